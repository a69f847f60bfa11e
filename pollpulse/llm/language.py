"""Language identification of whole texts, word by word.

A word's script narrows the languages it can belong to; its character n-grams score those that
are left. The Viterbi algorithm labels the words of a text so that their scores less a penalty
for each switch of language are highest, which cuts mixed texts into spans of one language.
The text's language is the one with most letters in its spans.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import Numbering, map_batches, parts, release_memory, table

#: Runs of letters, and of numeric signs like ½, which regular expressions count among letters.
LETTERS = re.compile(r"[^\W\d_]+")
#: First code point of each range of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
#: South Asian, Georgian and others, Latin and Greek additions, kana, Han, Hangul, and the rest.
SCRIPTS = np.array([0x41, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x10A0, 0x1E00, 0x3040, 0x3100, 0xAC00, 0xD7B0], np.int64)
BUCKETS = 1 << 16
#: Labelled texts that the model learns from, per language, about; a language needs no more.
MAX_TEXTS = 5000
#: What a switch of language costs, as a log likelihood.
SWITCH = 12.0
UNKNOWN = "und"
#: Words whose scores a task remembers.
REMEMBERED = 250_000
#: Characters of the texts that a task looks at together, about.
TOGETHER = 1_000_000


def is_word(found: str) -> bool:
    """Whether one of the characters is a letter indeed."""
    return found.isalpha() or any(map(str.isalpha, found))


def find_words(text: str | None) -> list[str]:
    return list(filter(is_word, LETTERS.findall(text or "")))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by a space, and where the words begin."""
    joined = " ".join(words).lower() + " "
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    return points, np.r_[0, np.flatnonzero(points == 32)[:-1] + 1]


def _grams(points: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams of one, two and three characters that end at each code point."""
    before = np.r_[32, points[:-1]]
    two = before * 1_000_003 + points
    three = np.r_[32, 32, points[:-2]] * 998_244_353 + two * 31 + 7
    return [(x * 0x9E3779B1 >> 13) % BUCKETS for x in (points * 7919 + 1, two, three)]


@dataclass(frozen=True)
class LanguageModel:
    """Log likelihoods of the n-gram buckets and of the scripts, a column per language."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word per language; languages that don't use its script get -inf
        unless no language does."""
        points, begins = _code_points(words)
        scores = sum(self.grams[g] for g in _grams(points))
        total = np.add.reduceat(scores, begins, axis=0)
        used = self.scripts[np.searchsorted(SCRIPTS, points[begins], "right")]
        return np.where(used | ~used.any(axis=1, keepdims=True), total, np.float32(-np.inf))


def label_words(scores: np.ndarray, words: np.ndarray, sizes: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language of each word. ``scores`` has a row per distinct word, ``words`` the row of
    each word of all texts, and ``sizes`` the number of words of each text.

    Texts advance together, a word at a time, longest first, so that a step is a few operations
    on the neighbouring columns that hold the texts' words of that number.
    """
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    step = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    texts = np.bincount(step)  # how many texts have a word of each number
    edges = np.r_[0, np.cumsum(texts)]
    place = edges[step] + np.repeat(rank, sizes)
    by_step = np.empty(len(words), np.int64)
    by_step[place] = words
    gain = np.ascontiguousarray(scores.T)[:, by_step]
    stays, source = np.empty(gain.shape, bool), np.empty(len(words), np.int64)
    value = np.zeros((len(gain), texts.max(initial=0)), gain.dtype)
    for t, n in enumerate(texts.tolist()):
        at, now = slice(edges[t], edges[t + 1]), value[:, :n]
        moved = now.max(axis=0) - switch
        np.greater_equal(now, moved, out=stays[:, at])
        now.argmax(axis=0, out=source[at])
        np.maximum(now, moved, out=now)
        now += gain[:, at]
    labels, own, column = np.empty(len(words), np.int64), value.argmax(axis=0), np.arange(value.shape[1])
    for t in range(len(texts) - 1, -1, -1):
        n, at = texts[t], slice(edges[t], edges[t + 1])
        labels[at] = own[:n]
        own[:n] = np.where(stays[:, at][own[:n], column[:n]], own[:n], source[at])
    return labels[place]


def fit_model(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn from texts with a language (text, lang), about ``max_texts`` of each language at most.

    Which texts are taken depends on a hash of their content, and copies of a text count once. The n-grams are counted on the
    executors; the driver gets one row per language and bucket.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    texts = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    shares = {r["lang"]: min(1.0, max_texts / r["count"]) for r in texts.collect()}
    if not shares:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.element_at(F.create_map(*[F.lit(x) for item in shares.items() for x in item]), F.col("lang"))
    sample = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def counted(columns: dict[str, list]) -> dict[str, list]:
        out = {"lang": [], "bucket": [], "n": []}
        for lang in sorted(set(columns["lang"])):
            texts = [text for text, own in zip(columns["text"], columns["lang"], strict=True) if own == lang]
            n = np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64)
            for part in parts(texts, TOGETHER):
                if words := find_words("\n".join(texts[part])):
                    points, begins = _code_points(words)
                    for grams in _grams(points):
                        n[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                    n[BUCKETS:] += np.bincount(np.searchsorted(SCRIPTS, points[begins], "right"), minlength=len(SCRIPTS) + 1)
            used = np.flatnonzero(n)
            out["lang"] += [lang] * len(used)
            out["bucket"] += used.tolist()
            out["n"] += n[used].tolist()
        return out

    counts = (map_batches(sample, counted, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(shares)
    n = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    n[counts["bucket"], counts["lang"].map(languages.index)] = counts["n"]
    grams, scripts = n[:BUCKETS] + 0.1, n[BUCKETS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts > 0.001 * scripts.sum(axis=0))


def language_spans(text: str, words: list[str], labels: list[str] | None, lang: str) -> list[dict]:
    """Spans of one language each, from the first letter to the last; no labels: all words are ``lang``."""
    if labels is None:
        return [{"begin": text.index(words[0]), "end": text.rindex(words[-1]) + len(words[-1]), "lang": lang}]
    spans: list[dict] = []
    for found, label in zip((m for m in LETTERS.finditer(text) if is_word(m[0])), labels, strict=True):
        if not spans or spans[-1]["lang"] != label:
            spans.append({"begin": found.start(), "end": 0, "lang": label})
        spans[-1]["end"] = found.end()
    return spans


def _identifier(shared: Broadcast, switch: float) -> Callable[[list[str | None]], dict[str, list]]:
    """The function that tasks apply to the texts of a batch: lang, score and spans of each."""
    seen: list = []

    def numbered(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words, and the scores by number; both last until too many words are known."""
        if not seen or len(seen[0]) > REMEMBERED:
            seen[:] = [Numbering(), np.zeros((0, len(shared.value.languages)), np.float32)]
        ids = seen[0].of(words)
        if fresh := list(itertools.islice(reversed(seen[0]), len(seen[0]) - len(seen[1])))[::-1]:
            seen[1] = np.concatenate([seen[1], shared.value.score_words(fresh)])
        return ids, seen[1]

    def identified(texts: list[str | None]) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "score": [], "spans": []}
        for part in parts(texts, TOGETHER):
            for name, values in identified_part(texts[part]).items():
                out[name] += values
        return out

    def identified_part(texts: list[str | None]) -> dict[str, list]:
        languages = shared.value.languages
        found = [find_words(text) if languages else [] for text in texts]
        out: dict[str, list] = {"lang": [UNKNOWN] * len(found), "score": [0.0] * len(found), "spans": [[] for _ in found]}
        words = list(itertools.chain.from_iterable(found))
        if not words:
            return out
        sizes = np.array(list(map(len, found)), np.int64)
        ids, scores = numbered(words)
        labels = label_words(scores, ids, sizes, switch)
        begins = np.cumsum(sizes) - sizes
        text_of = np.repeat(np.arange(len(found)), sizes)
        letters = np.bincount(text_of * len(languages) + labels, np.fromiter(map(len, words), np.int64, len(words)),
                              len(found) * len(languages)).reshape(len(found), -1)
        turns = np.bincount(text_of[1:][(labels[1:] != labels[:-1]) & (text_of[1:] == text_of[:-1])], minlength=len(found))
        for i in np.flatnonzero(sizes).tolist():
            out["lang"][i] = languages[letters[i].argmax()]
            out["score"][i] = float(letters[i].max() / letters[i].sum())
            own = [languages[x] for x in labels[begins[i]:begins[i] + sizes[i]].tolist()] if turns[i] else None
            out["spans"][i] = language_spans(texts[i], found[i], own, out["lang"][i])
        return out

    return identified


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Language, share of letters in it, and spans of every row's whole text (doc_id, text).

    ``spans`` lists (begin, end, lang) in code points, where the language changes. Texts that are
    null or have no letter, and all texts if the model knows no language, are ``und`` with score 0.
    """
    identified = _identifier(docs.sparkSession.sparkContext.broadcast(model), switch)
    return map_batches(docs.select("doc_id", "text"), lambda columns: {"doc_id": columns["doc_id"], **identified(columns["text"])},
                       "doc_id long, lang string, score double, spans array<struct<begin: int, end: int, lang: string>>")


def with_language(docs: DataFrame, model: LanguageModel, name: str, switch: float = SWITCH) -> DataFrame:
    """All rows and columns of ``docs`` with the language of ``text`` in a new column ``name``."""
    identified = _identifier(docs.sparkSession.sparkContext.broadcast(model), switch)

    @F.arrow_udf("string")
    def language(texts: pa.Array) -> pa.Array:
        found = pa.array(identified(texts.to_pylist())["lang"], pa.string())
        release_memory()
        return found

    # else the plan would call it once for each use of the new column
    return docs.withColumn(name, language.asNondeterministic()("text"))


def has_letter(text: str) -> Column:
    """Whether the text in column ``text`` has a letter, as LETTERS has it."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: any(is_word(m[0]) for m in LETTERS.finditer(value or ""))).astype(bool)

    return found(text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents whose id's checksum isn't held out."""
    docs = table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    found = identify_languages(docs, fit_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))
