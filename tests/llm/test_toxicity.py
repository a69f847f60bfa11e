"""Toxicity scores on texts whose insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pollpulse.llm import toxicity

pytest_plugins = ["corpus_tables"]
INSULTS = ["blorgface", "snarkwit", "grumbletoad"]


@pytest.fixture(scope="module")
def labelled() -> list[tuple[str | None, int | None]]:
    rng = random.Random(4)

    def text(toxic: bool) -> str:
        words = ["".join(rng.choices(["la", "mi", "ton", "der", "es"], k=rng.randrange(1, 5))) for _ in range(rng.randrange(20, 150))]
        return " ".join(words + [rng.choice(INSULTS) for _ in range(toxic * (1 + len(words) // 40))])

    return [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    rows = [*labelled, *labelled[:50], (None, 1), ("la mi", None), ("la", 7)]
    known = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, text string, toxic int, score string")
    return toxicity.fit_model(known, known)


def test_held_out_accuracy_and_misspellings(labelled, model):
    rng = random.Random(9)
    clean = [" ".join(rng.sample(text.split(), 15)) for text, toxic in labelled if not toxic][:100]
    assert np.mean(np.array(model.score(clean)) < 0.5) > 0.97
    for insult in ("snarkwitt", "Blorgfaces", "grumbltoad"):  # none of these was seen
        assert np.mean(np.array(model.score([f"{text} {insult}" for text in clean])) > 0.5) > 0.9


def test_subwords_equal_slices():
    words = ["ab", "abcdefgh", "é", "ab" * 500]
    buckets, counts = toxicity.subwords(words)
    assert counts.tolist() == [1 + sum(max(len(w) + 3 - n, 0) for n in toxicity.LENGTHS) for w in words]
    same, _ = toxicity.subwords(["ab"])
    assert buckets[:counts[0]].tolist() == same.tolist()
    of_text = dict(zip(*map(np.ndarray.tolist, next(toxicity.average_subwords(["ab ab é"])))))
    assert sum(of_text.values()) == pytest.approx(3)


def test_every_row_gets_a_score(odd_docs, no_docs, model):
    rows = toxicity.score_documents(odd_docs.union(odd_docs), model).collect()
    assert len(rows) == 2 * odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (1, 2, 3)}) == 1
    assert toxicity.score_documents(no_docs, model).count() == 0


def test_labels_of_one_kind_or_none(spark):
    for rows, expected in (([], 0), ([("a", 0)], 0), ([("a", 1)], 1)):
        known = spark.createDataFrame([(1, *r) for r in rows], "doc_id long, text string, toxic int")
        fitted = toxicity.fit_model(known, known)
        assert fitted.score(["a", None]) == pytest.approx([expected] * 2, abs=1e-6)
