"""Small document tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, id long, kept string"


def words(rng: random.Random, n: int, of: int = 400) -> list[str]:
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="session", autouse=True)
def tokenizers():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, nulls, blanks, one-word, periodic and long texts."""
    rng = random.Random(5)
    base = words(rng, 120)
    texts: dict[int, str | None] = {0: " ".join(base), 1: None, 2: "", 3: " \n\t ", 4: "Word", 5: "one two three", 6: "One two three"}
    for i in range(7, 27):  # near copies: a few words changed
        changed = base[:]
        for at in rng.sample(range(120), rng.randrange(4)):
            changed[at] = f"x{rng.randrange(9)}"
        texts[i] = " ".join(changed)
    passage = " ".join(words(rng, 60))
    for i in range(27, 40):
        texts[i] = " ".join(words(rng, rng.randrange(5, 90))) + "\n" + passage + " " + " ".join(words(rng, 9))
    texts[40] = "ab " * 400
    texts[41] = "ab " * 300 + "ende"
    texts[42] = "é" * 200 + " ß " + "日本語" * 60
    texts[43] = "日本語" * 70
    texts[44] = " ".join(words(rng, 30_000, 3000))
    texts[45] = texts[44][:5000] + " tail"
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts as documents with columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 5 == 0 else "en", "s", len(text or ""), 0.5, -i, "x") for i, text in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
