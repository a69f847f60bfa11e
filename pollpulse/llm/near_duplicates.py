"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is the set of its shingles of five words. Documents with the same set are one class.
Classes that agree in a band of MinHash values are candidates. Odd sketches, bitmaps that hold
the parity of the MinHash samples folded into them, tell from one XOR how many samples differ
and drop candidates that are surely too different; the full sets confirm the others.

Candidates are compared in two steps so that a large group of near copies costs no pair of all
with all: first every class with the smallest of each of its bands, and then the classes of a
band that are still unconnected. Small bands give pairs; large ones are compared in blocks, which
emit links alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import WORDS, Numbering, map_batches, stored, table

SHINGLE = 5
#: 32 bands of 6 values: a pair of similarity 0.8 is missed once in 17,000 times, one of 0.85 once in 3 million.
BANDS, ROWS = 32, 6
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: Candidates whose estimate lies this far below the threshold are dropped (over five standard errors).
MARGIN = 0.17
#: Members up to which a band gives pairs (so at most 32 each), and members of a block above it.
SMALL, BLOCK = 64, 1000
_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, SAMPLES, 1), np.uint32)
_UPPER = re.compile("[A-Z]+")


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Shingles:
    """Sorted hashes of a text's distinct shingles; remembers the hashes of words up to a limit."""

    def __init__(self, remembered: int = 150_000):
        self.words: dict[str, int] = {}
        self.remembered = remembered

    def of(self, text: str | None) -> np.ndarray:
        text = _UPPER.sub(lambda m: m[0].lower(), text or "")
        words = re.findall(WORDS, text)
        if len(self.words) > self.remembered:
            self.words.clear()
        known = self.words
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word.encode())
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(SHINGLE, len(hashes))
        if not size:
            return hashes
        made = np.full(len(hashes) - size + 1, size, np.uint64)
        for i in range(size):
            made = _mix(made * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(made)])
        return np.unique(made)


def sign(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch (both int64) of a document's shingles."""
    low = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 512):
        least = np.minimum(least, (((low[i:i + 512] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1)))).min(axis=1))
    samples = _mix(least.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)))
    keys = np.zeros(BANDS, np.uint64)
    for column in samples.reshape(BANDS, ROWS).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    odd = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return keys.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)


def sign_documents(docs: DataFrame) -> DataFrame:
    """Shingle count, set digest, band keys and odd sketch of every row of ``docs`` (doc_id, text)."""
    state: list[Shingles] = []

    def signed(columns: dict[str, list]) -> dict[str, list]:
        shingles = state[0] if state else state.append(Shingles()) or state[0]
        out: dict[str, list] = {"doc_id": columns["doc_id"], "n_shingles": [], "set_id": [], "bands": [], "sketch": []}
        for text in columns["text"]:
            own = shingles.of(text)
            bands, sketch = sign(own) if len(own) else ([], [])
            out["n_shingles"].append(len(own))
            out["set_id"].append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
            out["bands"].append(bands)
            out["sketch"].append(sketch)
        return out

    return map_batches(docs.select("doc_id", "text"), signed,
                       "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>")


def _similarity(a: Column, b: Column) -> Column:
    """Estimate from two odd sketches: from the number of odd bits of their XOR."""
    differ = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * F.log(F.greatest(1 - 2 * differ / SKETCH_BITS, F.lit(1e-9)))


def confirm_pairs(pairs: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of ids of ``classes`` (id, text, sketch) whose full sets have a similarity of
    ``threshold`` percent."""
    sketch = classes.select("id", "sketch")
    likely = (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
              .filter(_similarity(F.col("sketch_a"), F.col("sketch_b")) >= threshold / 100 - MARGIN).select("a", "b"))
    texts = classes.select("id", "text")
    both = likely.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b")
    state: list[Shingles] = []

    def compared(columns: dict[str, list]) -> dict[str, list]:
        shingles = state[0] if state else state.append(Shingles()) or state[0]
        kept: dict[str, list] = {"a": [], "b": []}
        last, own = None, np.zeros(0, np.uint64)
        for a, b, text_a, text_b in zip(*columns.values(), strict=True):
            if a != last:  # the join leaves the rows sorted by a
                last, own = a, shingles.of(text_a)
            other = shingles.of(text_b)
            common = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * common >= threshold * (len(own) + len(other) - common):
                kept["a"].append(a)
                kept["b"].append(b)
        return kept

    return map_batches(both, compared, "a long, b long", rows=2000)


def connect(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``edges`` (a, b), as (id, component).

    Each round gives every id the least label of its neighbours, and then that label's own
    label, so that the distance covered doubles.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near"))
                    .select("id", F.least("id", "near").alias("component")))
    while True:
        least = (both.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
                 .join(labels, "id").select("id", "component", F.least("component", "near").alias("near")))
        jump = labels.toDF("near", "further")
        new = stored(least.join(jump, "near").select("id", F.least("near", "further").alias("new"), "component"))
        labels = new.select("id", F.col("new").alias("component"))
        if new.filter("new <> component").isEmpty():
            return labels


def _unconnected(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members (band, id, component) of the bands that hold more than one component."""
    own = members.join(labels, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed = own.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return own.join(mixed.select("band"), "band")


def _star_pairs(members: DataFrame) -> DataFrame:
    """Each member of a band with the band's smallest."""
    first = members.groupBy("band").agg(F.min("id").alias("a"))
    return members.join(first, "band").filter("id <> a").select("a", F.col("id").alias("b")).distinct()


def _all_pairs(members: DataFrame) -> DataFrame:
    """All pairs of members of one band that are in different components."""
    return (members.toDF("band", "a", "component_a").join(members.toDF("band", "b", "component_b"), "band")
            .filter("a < b and component_a <> component_b").select("a", "b").distinct())


def _block_links(members: DataFrame, classes: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) between different components of each band, found in tasks that hold two blocks."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    placed = (members.select("band", "id", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
              .select("band", "id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .join(classes.select("id", "text"), "id"))

    def linked(group: pa.Table) -> pa.Table:
        shingles = Shingles()
        sets = [shingles.of(text) for text in group["text"].to_pylist()]
        ids, components = group["id"].to_numpy(), group["component"].to_numpy()
        sizes = np.array(list(map(len, sets)))
        begins, numbers = np.cumsum(sizes) - sizes, np.unique(np.concatenate(sets), return_inverse=True)[1]
        names, counts = np.unique(components, return_counts=True)
        has, links = np.zeros(len(numbers), bool), []
        for i in np.flatnonzero(components != names[counts.argmax()]).tolist():  # one of each pair is outside the largest
            own = numbers[begins[i]:begins[i] + sizes[i]]
            has[own] = True
            common = np.add.reduceat(has[numbers], begins, dtype=np.int64)
            has[own] = False
            near = (100 * common >= threshold * (sizes + sizes[i] - common)) & (components != components[i])
            links += [(int(ids[i]), int(other)) for other in ids[near]]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return placed.groupBy("band", "low", "high").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Component of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets have at least ``threshold`` percent in common;
    ``component_id`` is the smallest id reachable by links, and that document is kept. Texts
    without words are linked with nothing. Rows with a null id join groups but never name one.
    """
    signed = stored(sign_documents(docs))
    ids = signed.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    classes = stored(signed.join(ids.select("id"), signed["doc_id"] == F.col("id"), "left_semi")
                     .select(F.col("doc_id").alias("id"), "set_id", "bands", "sketch").dropDuplicates(["id"]))
    bands = classes.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = stored(bands.join(shared, "band"))
    alike = members.select("id").distinct().join(docs.select(F.col("doc_id").alias("id"), "text"), "id").dropDuplicates(["id"])
    alike = stored(alike.join(classes.select("id", "sketch"), "id"))
    edges = stored(confirm_pairs(_star_pairs(members), alike, threshold))
    rest = _unconnected(members, connect(edges))
    rest = stored(rest.join(rest.groupBy("band").agg(F.count("*").alias("n")), "band"))
    pairs = confirm_pairs(_all_pairs(rest.filter(F.col("n") <= SMALL).drop("n")), alike, threshold)
    labels = connect(edges.union(stored(pairs.union(_block_links(rest.filter(F.col("n") > SMALL), alike, threshold)))))

    components = ids.join(labels, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(components, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with at least 85 percent of their shingles in common."""
    return near_duplicates(table(spark, source_dir, "documents"), threshold=85)
