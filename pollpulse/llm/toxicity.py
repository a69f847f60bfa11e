"""Toxicity of whole texts, from the pieces of their words.

Every word is a bag of subwords: itself and its runs of three to six characters. A text's vector is the
average of the vectors of its words' subwords, and a softmax tells toxic from other texts. Vectors and
softmax are trained together. Misspellings and new forms share most subwords with words that were seen.

Common subwords say little, so each weighs more the fewer training texts hold it, and the average is
scaled to length one, as few of the words of a long text are toxic. As the softmax is linear, a trained model
comes down to what each subword adds to the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import Numbering, map_batches, parts, table

#: Runs of letters and digits.
WORDS = re.compile(r"[^\W_]+")
BUCKETS = 1 << 16
LENGTHS = range(3, 7)
#: Labelled texts that the model learns from, per label, about.
MAX_TEXTS = 4000
DIMENSIONS, PASSES, RATE = 8, 5, 4.0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of all words, one word after the other, and the number of subwords of each."""
    points = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    begins = np.cumsum(sizes) - sizes
    left = np.repeat(begins + sizes, sizes) - np.arange(len(points))  # characters from here to the end of the word
    made, used = np.zeros((len(points), 1 + len(LENGTHS)), np.uint64), np.zeros((len(points), 1 + len(LENGTHS)), bool)
    powers = np.cumprod(np.full(sizes.max(initial=1), _MIX))
    if words:
        made[begins, 0] = np.add.reduceat((points + np.uint64(1)) * powers[left - 1], begins)
        used[begins, 0] = True
    run = points
    for n in range(2, LENGTHS.stop):
        run = run[:-1] * np.uint64(1_000_003) + points[n - 1:]
        if n in LENGTHS:
            column = n - LENGTHS.start + 1
            made[:len(run), column] = run
            used[:len(run), column] = left[:len(run)] >= n
    counts = np.add.reduceat(used.sum(axis=1), begins) if words else sizes
    return (made[used] * _MIX >> np.uint64(48)).astype(np.int32), counts


def average_subwords(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different subword buckets of each text, and how much of its words each makes up."""
    for part in parts(texts, 1_000_000):
        ids = Numbering()
        numbered = [ids.of(WORDS.findall((text or "").lower())) for text in texts[part]]
        buckets, sizes = subwords(list(ids))
        begins = np.cumsum(sizes) - sizes
        for own in numbered:
            words, times = np.unique(own, return_counts=True)
            n = sizes[words]
            of_word = np.repeat(begins[words] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            shares = np.bincount(buckets[of_word], np.repeat(times / n, n), BUCKETS)
            used = np.flatnonzero(shares)
            yield used, shares[used]


@dataclass(frozen=True)
class ToxicityModel:
    """What each subword adds, its weight in the average, and the score of no words at all."""

    adds: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: list[str | None]) -> list[float]:
        scores = []
        for used, shares in average_subwords(texts):
            vector = weigh(shares, self.weights[used])
            scores.append(1 / (1 + math.exp(-max(min(float(vector @ self.adds[used]) + self.base, 500), -500))))
        return scores


def weigh(shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted average, scaled to length one."""
    vector = shares * weights
    return vector / max(math.sqrt(vector @ vector), 1e-12)


def train(texts: list[str], toxic: np.ndarray, passes: int = PASSES, rate: float = RATE) -> ToxicityModel:
    """Fit subword vectors and softmax together by gradient steps, a text at a time."""
    samples = list(average_subwords(texts))
    holding = np.bincount(np.concatenate([used for used, _ in samples]), minlength=BUCKETS)
    weights = np.log((len(texts) + 1) / np.maximum(holding, 1))
    samples = [(used.astype(np.int32), weigh(shares, weights[used]).astype(np.float32)) for used, shares in samples]
    random = np.random.default_rng(1)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    softmax, base = random.normal(0, 1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    for step in range(passes):
        now = rate * (1 - step / passes)
        for i in random.permutation(len(samples)).tolist():
            buckets, share = samples[i]
            own = vectors[buckets]
            average = share @ own
            likely = average @ softmax + base
            likely = np.exp(likely - likely.max())
            error = likely / likely.sum()
            error[toxic[i]] -= 1
            vectors[buckets] = own - (now * share)[:, None] * (softmax @ error)
            softmax -= 0.01 * now * np.outer(average, error)
            base -= 0.1 * now * error
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), weights.astype(np.float32), float(base[1] - base[0]))


def fit_model(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic: 0 or 1), about ``max_texts`` of each label at most.

    Which texts are taken depends on a hash of their content, and copies count once. One task trains on
    them. The model then allows for the share of toxic texts among all labelled ones. Rows with a null or
    another label don't count; without texts of both labels nothing is learnt and the score is their share.
    """
    whole = docs.select("doc_id", "text").filter("text is not null")
    rows = whole.select("doc_id", F.xxhash64("text").alias("hash")).join(
        labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    different = rows.groupBy("toxic", "hash").agg(F.min("doc_id").alias("doc_id"))
    texts = dict(different.groupBy("toxic").count().collect())
    if len(texts) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.ones(BUCKETS, np.float32), 30.0 if 1 in texts else -30.0)
    shares = {label: min(1.0, max_texts / n) for label, n in texts.items()}
    taken = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]) * 1_000_000
    chosen = different.filter(F.pmod("hash", F.lit(1_000_000)) < taken).select("doc_id", "toxic")  # about two times max_texts rows
    sample = whole.join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct()

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())])).sort_by("text")
        if known.num_rows:
            model = train(known["text"].to_pylist(), known["toxic"].to_numpy())
            arrays = [pa.array([np.asarray(x, np.float32).tobytes()]) for x in (model.adds, model.weights)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([model.base])], names=["adds", "weights", "base"])

    row = sample.repartition(1).mapInArrow(trained, "adds binary, weights binary, base double").first()
    if row is None:  # the hashes left no text
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.ones(BUCKETS, np.float32), float(np.log(texts[1] / texts[0])))
    adds, weights = (np.frombuffer(row[name], np.float32) for name in ("adds", "weights"))
    return ToxicityModel(adds, weights, row["base"] - float(np.log(shares[1] / shares[0])))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity (doc_id, score) of every row's whole text (doc_id, text), from 0 to 1.

    Null texts and those without words get the score that no words have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(docs.select("doc_id", "text"), lambda columns: {"doc_id": columns["doc_id"], "score": shared.value.score(columns["text"])},
                       "doc_id long, score double")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents whose id's checksum isn't held out."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return (score_documents(docs, fit_model(docs.filter(~held_out), labels))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
