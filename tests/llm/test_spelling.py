"""Spelling variants against a comparison of all words with all words. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from pollpulse.llm import spelling

pytest_plugins = ["corpus_tables"]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts: list[str | None], min_letters: int, min_count: int) -> set[tuple]:
    lower = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abÀé", k=rng.randrange(1, 9))) for _ in range(500)]
    words += ["aaaaaa", "aaaaa", "Aaaaa", "ÀAAAA", "b" * 3000, "b" * 3001, "b" * 2999 + "a"]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(60))) for _ in range(60)]
    return [*made, " ".join(words[-7:]), None, "", " 1_2 ", made[0], made[0]]


@pytest.mark.parametrize("letters", [20_000, 60])  # whole blocks, and blocks cut into parts
def test_variants_equal_comparison_of_all_words(spark, texts, monkeypatch, letters):
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", letters)
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    for min_letters, min_count in ((5, 3), (1, 1)):
        got = [tuple(r) for r in spelling.spelling_variants(docs, min_letters, min_count).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(texts, min_letters, min_count)


def test_no_words(spark, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0


def test_counts_are_passed_on_when_there_are_many(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 10)
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {(r["word"], r["n"]) for r in spelling.count_words(docs).collect()} == {(w, n) for w, _, _, n, *_ in expected(texts, 5, 3)}


def test_one_edit_of_equal_starts_and_ends():
    for a, b in itertools.permutations(["ab", "aab", "abb", "aba", "bb", "ba", "bab"], 2):
        if len(b) in (len(a), len(a) + 1):
            width = len(a) + 1
            own, other = spelling._letters([a], width), spelling._letters([b], width)
            assert spelling.one_edit(own, other, np.array([len(b) > len(a)]))[0] == one_edit(a, b), (a, b)
