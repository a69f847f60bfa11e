"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from pollpulse.llm import near_duplicates as module
from pollpulse.llm.common import WORDS
from pollpulse.llm.near_duplicates import connect, near_duplicates
from pollpulse.llm.repeated_text import LENGTH, remove_repeats, suffix_arrays

pytest_plugins = ["corpus_tables"]


def shingles(text: str | None) -> set:
    found = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(found))
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()


def components(texts: dict[int, str | None], threshold: int) -> dict[int, int]:
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= threshold * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("threshold", [80, 85])
@pytest.mark.parametrize("sizes", [(64, 1000), (2, 4)])
def test_near_duplicates_match_all_pairs(odd_docs, odd_texts, threshold, sizes, monkeypatch):
    monkeypatch.setattr(module, "SMALL", sizes[0])
    monkeypatch.setattr(module, "BLOCK", sizes[1])
    got = {r["doc_id"]: r for r in near_duplicates(odd_docs, threshold).collect()}
    want = components(odd_texts, threshold)
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in odd_texts.items()}
    assert all(r["kept"] == (i == want[i]) for i, r in got.items())


def test_near_duplicates_of_nothing_and_null_ids(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "z")], "doc_id long, text string")
    got = sorted(near_duplicates(rows).select("doc_id", "component_id", "kept").collect(), key=str)
    assert [tuple(r) for r in got] == [(3, 3, True), (3, 3, True), (None, 3, False), (None, None, True)]


def test_connect_follows_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (81, 90)], "a long, b long")
    got = {r["id"]: r["component"] for r in connect(edges).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {80: 80, 81: 80, 90: 80}


def without_repeats(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen: dict[bytes, int] = {}
    data = {i: (texts[i] or "").encode() for i in sorted(texts)}
    for i, x in data.items():
        for k in range(len(x) - LENGTH + 1):
            seen.setdefault(x[k:k + LENGTH], i)
    out = {}
    for i, x in data.items():
        gone = bytearray(len(x))
        for k in range(len(x) - LENGTH + 1):
            if seen[x[k:k + LENGTH]] < i:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        left = bytes(c for c, g in zip(x, gone, strict=True) if not g)
        out[i] = (len(x), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore"))
    return out


@pytest.mark.parametrize("sizes", [(4_000_000, 8_000_000), (3_000, 20_000)])
def test_repeated_passages_match_brute_force(odd_docs, odd_texts, sizes):
    got = remove_repeats(odd_docs, *sizes).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == without_repeats(odd_texts)
    assert all(r["others"]["id"] == -r["doc_id"] and r["others"]["kept"] == "x" for r in got)


def test_small_packs_share_a_suffix_array():
    n = 300
    docs = [pa.scalar(zstandard.compress(np.array([i]).tobytes())) for i in range(n)]
    texts = [pa.scalar(zstandard.compress(bytes([i % 7]) * (LENGTH + 1))) for i in range(n)]
    [(counts, owners, suffixes, _)] = suffix_arrays([np.array([2])] * n, docs, texts)
    assert counts.tolist() == [2] * n and owners.tolist() == list(range(n))
    assert len(suffixes) == 2 * n and len(set(suffixes.tolist())) == 7
    assert len(list(suffix_arrays([np.array([2])] * n, docs, texts, least=3 * (LENGTH + 1)))) == n / 3


def test_repeated_passages_of_nothing_and_repeated_rows(spark, no_docs):
    assert remove_repeats(no_docs).count() == 0
    rows = spark.createDataFrame([(1, "a" * 80), (1, "a" * 80), (None, "b" * 60), (2, "b" * 60)], "doc_id long, text string")
    got = sorted((str(r["doc_id"]), r["n_removed"]) for r in remove_repeats(rows).collect())
    assert got == [("1", 0), ("1", 0), ("2", 60), ("None", 0)]
