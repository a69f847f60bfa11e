"""Licence search against an alignment of whole texts, and on texts that are hard on it."""

import random
import time

from pyspark.sql import functions as F

from pollpulse.llm.license_texts import LICENSE_TEXTS
from pollpulse.llm.licenses import SKIPS, WORD, find_notices

pytest_plugins = ["corpus_tables"]


def aligned_words(text: list[str], notice: list[str]) -> int:
    """Matching words of the best local alignment over all cells."""
    before, best = [(0, 0)] * (len(text) + 1), (0, 0)
    for word in notice:
        row = [(0, 0)]
        for i, own in enumerate(text):
            cell = max((0, 0), (before[i + 1][0] - 1, before[i + 1][1]), (row[i][0] - 1, row[i][1]))
            if own == word:
                cell = max(cell, (before[i][0] + SKIPS, before[i][1] + 1))
            row.append(cell)
        before, best = row, max(best, max(row))
    return best[1]


def test_coverage_equals_a_full_alignment(spark):
    draw = random.Random(3)
    rows = []
    for name in ("MIT", "ISC", "BSD-3-Clause", "Apache-2.0 header", "GPL-2.0 header"):
        for rate in (0.02, 0.05, 0.1):
            words = []
            for word in WORD.findall(LICENSE_TEXTS[name].lower()):
                change = draw.random() / rate
                words += [] if change < 0.3 else ["changed"] if change < 0.6 else [word, "added"] if change < 1 else [word]
            rows.append((len(rows), name, " ".join(["before", *words, "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    for name in {row[1] for row in rows}:
        own = {row[0]: row[2] for row in rows if row[1] == name}
        notice = WORD.findall(LICENSE_TEXTS[name].lower())
        found = find_notices(docs.filter(F.col("name") == name), {name: LICENSE_TEXTS[name]}, coverage=0.5).collect()
        assert {r["doc_id"]: [round(f["coverage"] * len(notice)) for f in r["found"]] for r in found} == {
            i: [aligned_words(text.split(), notice)] for i, text in own.items()}


def test_long_texts_of_licence_words_take_seconds(spark):
    texts = ["of this license " * 60_000, "Released under the MIT License. " * 3_000, (LICENSE_TEXTS["MIT"] + "\n") * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    begin = time.monotonic()
    found = {r["doc_id"]: r["found"] for r in find_notices(docs).collect()}
    assert time.monotonic() - begin < 60
    assert [len(found[i]) for i in range(3)] == [0, 3_000, 200]
    assert all(f["coverage"] == 1 for f in found[1] + found[2])


def test_rows_repeat_and_tables_may_be_empty(spark):
    notice = "İ Released under the MIT License"
    docs = spark.createDataFrame([(1, notice, "x"), (1, notice, "x"), (None, notice, None), (2, "", "x")], "doc_id long, text string, found string")
    rows = [(r["doc_id"], [(f["begin"], f["end"]) for f in r["found"]]) for r in find_notices(docs).collect()]
    assert sorted(rows, key=str) == [(1, [(2, len(notice))]), (1, [(2, len(notice))]), (2, []), (None, [(2, len(notice))])]
    assert find_notices(docs.limit(0)).collect() == []
    assert find_notices(docs, {}).filter(F.size("found") > 0).count() == 0
