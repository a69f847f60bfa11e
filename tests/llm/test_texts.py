"""Benchmark passages, packing, token counts, quality, language and notices on made-up texts."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollpulse.llm import language, quality
from pollpulse.llm.common import vocabulary_file
from pollpulse.llm.decontamination import clean_documents, contaminated_documents
from pollpulse.llm.license_texts import LICENSE_TEXTS
from pollpulse.llm.licenses import find_notices
from pollpulse.llm.packing import best_fit, pack_documents
from pollpulse.llm.token_counts import LongestMatch, count_tokens

pytest_plugins = ["corpus_tables"]


def bench_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark, odd_docs, odd_texts, scratch_dir):
    items = [("b1", odd_texts[0]), ("b1", odd_texts[0]), ("a", "One, TWO three!"), ("c", None), ("d", "?"), (None, "ende"),
             ("É", "É" * 200), ("long", odd_texts[44][700:900]), ("7", "never seen words at all " * 4)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    odd_docs.write.parquet(f"{scratch_dir}/documents.parquet")
    benchmark.write.parquet(f"{scratch_dir}/benchmark.parquet")
    want = {}
    for i, text in odd_texts.items():
        own, hit, names = bench_words(text), set(), set()
        for name, item in items:
            words = bench_words(item)
            n = min(10, len(words))
            windows = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    names.update({name} - {None})
        want[i] = (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    got = {r["doc_id"]: tuple(r)[1:] for r in contaminated_documents(spark, scratch_dir).collect()}
    assert got == want
    left = clean_documents(odd_docs, benchmark)
    assert left.columns == odd_docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, w in want.items() if not w[-1]}
    assert clean_documents(odd_docs, benchmark.limit(0)).count() == len(odd_texts)


def test_packed_pieces_hold_every_token_once(odd_docs, odd_texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(pack_documents(odd_docs).collect(), key=lambda r: (r["doc_id"], r["start"]))
    for doc_id, own in itertools.groupby(pieces, key=lambda r: r["doc_id"]):
        own, ids = list(own), [*tokenizer.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert [i for r in own for i in r["ids"]] == ids
        assert all(r["doc_tokens"] == len(ids) and r["length"] == len(r["ids"]) for r in own)
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    for _, own in itertools.groupby(sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        end = 0
        for r in own:
            assert r["offset"] == end
            end += r["length"]
        assert end <= 1024
    assert {r["doc_id"] for r in pieces} == set(odd_texts)
    assert pack_documents(no_docs).count() == 0


def test_special_tokens_and_long_white_space_are_encoded(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "a" + " " * 1_200_000 + "b", "\n" * 1_200_000, "a" * 1_200_000]  # made up for the test
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        own = sorted((r["start"], r["ids"]) for r in pieces if r["doc_id"] == i)
        assert [x for _, ids in own for x in ids] == [*tokenizer.encode(text, add_special_tokens=False).ids, 0], i


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(3)
    lengths = np.array([rng.randrange(1, 65) for _ in range(500)])
    sequence, offset, used = best_fit(lengths, 64)
    rooms: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        fits = [room for room in rooms if room >= lengths[i]]
        room = min(fits, default=64)
        assert offset[i] == 64 - room
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
    assert used == len(rooms) == len(set(sequence.tolist()))


def test_token_counts_equal_greedy_matching(odd_docs, odd_texts):
    pieces = {base64.b64decode(line.split()[0]) for line in vocabulary_file("byte_bpe_50k.tiktoken").splitlines()}
    longest = max(map(len, pieces))

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word, n = word[next(k for k in range(longest, 0, -1) if word[:k] in pieces and k <= len(word)):], n + 1
        return n

    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(odd_docs).collect()}
    for i, text in odd_texts.items():
        if len(text or "") < 3000:
            assert got[i] == sum(greedy(w.encode()) for w in re.findall(r" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]", text or "")), i
    automaton = LongestMatch([b"ab", b"abcd", b"bc", b"cde"])
    assert [automaton.count(w) for w in (b"", b"abcd", b"abcde", b"abce", b"zabc")] == [0, 1, 2, 3, 3]


def test_repeated_words_match_counting(odd_texts):
    for text in odd_texts.values():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts: dict = {}
        for g in grams:
            counts[g] = counts.get(g, 0) + 1
        want = len({i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)})
        assert quality.measure_text(text)[5] == want
    assert quality.measure_text("a # b\n\na # b\n") == (6, 6, 2, 2, 1, 0)


def test_levels_keep_the_risk(spark):
    good, bad = np.zeros((2, quality.LEVELS + 1), np.int64)
    good[0], good[3], bad[12] = 990, 10, 50
    assert 3 < quality.choose_level(good, bad, 0.02, 0.05) <= 12
    good[12] = 500  # good texts as severe as the bad ones
    assert quality.choose_level(good, bad, 0.02, 0.05) == quality.LEVELS + 1
    assert quality.choose_level(good * 0, bad, 0.02, 0.05) == quality.LEVELS + 1
    assert quality.at_most(0, 10, 0.5) == pytest.approx(0.5**10)
    assert quality.at_most(1, 3, 0.25) == pytest.approx(0.75**3 + 3 * 0.25 * 0.75**2)


def test_quality_rejects_symbols_not_prose(spark, odd_docs):
    rng = random.Random(1)
    prose = [(i, " ".join(f"wort{rng.randrange(500)}" for _ in range(60)), "de", 1) for i in range(400)]
    junk = [(i, " ".join(f"wo{rng.randrange(500)}###" for _ in range(60)), "de", 0) for i in range(400, 500)]
    docs = spark.createDataFrame(prose + junk, "doc_id long, text string, lang string, quality int")
    kept = quality.judge_documents(docs, docs.select("doc_id", "quality")).filter("kept").select("doc_id")
    assert {r[0] for r in kept.collect()} == set(range(400))
    none = quality.judge_documents(odd_docs, docs.select("doc_id", "quality").limit(0))
    assert none.filter("kept = base_failed").count() == 0


def test_languages_and_spans(spark, odd_docs, no_docs):
    rng = random.Random(2)
    say = {"xx": "lorem ipsum dolor amet", "yy": "kwik zwart bijzon wek", "ru": "слово дело мир"}
    train = spark.createDataFrame([(" ".join(rng.choices(say[lang].split(), k=30)), lang) for lang in say for _ in range(20)]
                                  + [(None, "xx"), ("text", None)], "text string, lang string")
    model = language.fit_model(train)
    mixed = "lorem ipsum dolor amet lorem ipsum. kwik zwart bijzon wek kwik zwart bijzon wek kwik"
    docs = spark.createDataFrame([(1, "ipsum dolor"), (2, "МИР слово"), (3, mixed), (4, None), (5, "12 -"), (6, "½ ² ①")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify_languages(docs, model).collect()}
    assert {i: r["lang"] for i, r in got.items()} == {1: "xx", 2: "ru", 3: "yy", 4: "und", 5: "und", 6: "und"}
    assert [(mixed[s["begin"]:s["end"]], s["lang"]) for s in got[3]["spans"]] == [(mixed[:34], "xx"), (mixed[36:], "yy")]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    untaught = language.fit_model(train.limit(0))
    assert {r["lang"] for r in language.identify_languages(odd_docs, untaught).collect()} == {"und"}
    assert language.identify_languages(no_docs, model).count() == 0
    assert language.with_language(odd_docs, model, "found").columns == [*odd_docs.columns, "found"]


def test_copies_of_a_text_do_not_change_the_model(spark):
    texts = spark.createDataFrame([(f"lorem ipsum {chr(97 + i) * 3}", "xx") for i in range(20)], "text string, lang string")
    copies = texts.limit(1).crossJoin(spark.range(500)).select("text", "lang")
    for most in (10, 100):
        assert np.array_equal(language.fit_model(texts, most).grams, language.fit_model(texts.union(copies), most).grams)


def test_word_labels_are_the_best_path():
    rng = np.random.default_rng(0)
    for _ in range(20):
        sizes, scores = rng.integers(0, 6, 5), rng.random((7, 3)) * 3
        words = rng.integers(0, 7, sizes.sum())
        labels, at = language.label_words(scores, words, sizes, 1.0), 0
        for n in sizes.tolist():
            own = words[at:at + n]

            def total(path, own=own):
                return sum(scores[w, x] for w, x in zip(own, path, strict=True)) - sum(a != b for a, b in itertools.pairwise(path))

            assert total(labels[at:at + n]) == pytest.approx(max(map(total, itertools.product(range(3), repeat=n))))
            at += n


def test_notices_with_spans(spark, odd_docs):
    notice = "Licensed under the Apache License, Version 2.0."
    near = "released under  the old MIT license"
    docs = spark.createDataFrame([(1, f"Intro text.\n{notice} More."), (2, near), (3, "the license under which"), (4, None), (5, f"{notice}\n{near}")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: [(f["name"], f["begin"], f["end"], f["coverage"]) for f in r["found"]] for r in find_notices(docs).collect()}
    assert got[1] == [("Apache-2.0 notice", 12, 12 + len(notice) - 1, 1.0)]
    assert got[2] == [("MIT notice", 0, len(near), 1.0)]
    assert got[3] == got[4] == []
    assert [f[0] for f in got[5]] == ["Apache-2.0 notice", "MIT notice"]
    assert find_notices(odd_docs).filter(F.size("found") > 0).count() == 0


def test_every_known_text_is_told_from_its_relatives(spark):
    docs = spark.createDataFrame([(i, f"Some words before. {text} Then others.") for i, text in enumerate(LICENSE_TEXTS.values())], "doc_id long, text string")
    got = {r["doc_id"]: [(f["name"], f["coverage"]) for f in r["found"]] for r in find_notices(docs).collect()}
    assert {"BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-2.1 header", "AGPL-3.0 header", "MPL-2.0"} <= set(LICENSE_TEXTS)
    assert got == {i: [(name, 1.0)] for i, name in enumerate(LICENSE_TEXTS)}


def test_notices_with_added_words_and_cut_off_notices(spark):
    mit = LICENSE_TEXTS["MIT"].split()
    added = [f"footer{i}" for i in range(40)]  # made up for the test
    texts = [mit[:80] + added + mit[80:], mit[:80], mit + added + mit]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [(f["name"], f["begin"], f["end"], round(f["coverage"], 1)) for f in r["found"]] for r in find_notices(docs).collect()}
    whole = len(" ".join(mit)) - 1
    assert got[0] == [("MIT", 0, len(" ".join(texts[0])) - 1, 1.0)]
    assert got[1] == [("MIT", 0, len(" ".join(texts[1]).rstrip(",.")), 0.5)]
    assert got[2] == [("MIT", 0, whole, 1.0), ("MIT", len(" ".join(mit + added)) + 1, len(" ".join(texts[2])) - 1, 1.0)]
