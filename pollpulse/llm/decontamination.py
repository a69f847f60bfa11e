"""Removal of benchmark passages from training text, with DataFrame functions only.

Benchmark items and documents become lower-case words; every run of ``n`` item words is a
window (a shorter item is one window). The windows' hashes are looked up among those of the
documents, and each hit is verified by a second, independent hash of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import table

#: Letters and digits of ASCII, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Windows are sent to every executor up to this number (about 100 MB) and joined by shuffle above it.
BROADCAST_WINDOWS = 1_000_000


def _lower(text: Column) -> Column:
    """Lower-case A-Z alone; text of one byte per character is ASCII, where ``lower`` does just that."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _windows(words: Column, length: Column | int) -> Column:
    """Every window of ``length`` words: first word's position, length, and two hashes."""
    length = F.lit(length) if isinstance(length, int) else length
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(F.array().cast("array<int>"))

    def window(start: Column) -> Column:
        part = F.slice(words, start, length)
        return F.struct(start.alias("start"), length.alias("length"), F.xxhash64(part).alias("key"), F.hash(part).alias("proof"))

    return F.transform(starts, window)


def benchmark_windows(benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Distinct windows of the items (item_id, text): key, proof, length, items.

    Items without words have none. Items with a null id count as hits but are never listed.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), _word_hashes(F.col("text")).alias("words"))
    return (words.filter(F.size("words") > 0)
            .select("item", F.inline(_windows(F.col("words"), F.least(F.size("words"), F.lit(n)))))
            .groupBy("key", "proof", "length").agg(F.collect_set("item").alias("items")))


def find_passages(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Per document (doc_id, text): n_words, the hit windows, and the items they come from.

    ``hits`` lists the (start, length) of each window found, in words counted from 1. Null and
    empty texts have no words. Rows that repeat both id and text count as one document; rows
    that share only the id are told apart by ``version``, a hash of the text.
    """
    windows = benchmark_windows(benchmark, n)
    sizes = windows.groupBy("length").count().collect()  # n rows at most
    if sum(r["count"] for r in sizes) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    words = docs.select("doc_id", F.xxhash64("text").alias("version"), _word_hashes(F.col("text")).alias("words"))
    # One row of length 0 stands for the document itself, so that a single scan also counts its words.
    itself = F.array(F.struct(F.size("words").alias("start"), F.lit(0).alias("length"),
                              F.xxhash64("doc_id", "version").alias("key"), F.lit(0).alias("proof")))
    found = (words.select("doc_id", "version", F.inline(F.concat(itself, *[_windows(F.col("words"), r["length"]) for r in sizes])))
             .join(windows, ["key", "proof", "length"], "left")
             .filter(F.col("items").isNotNull() | (F.col("length") == 0)))
    hit = F.col("length") > 0
    return (found.groupBy("doc_id", "version")
            .agg(F.max(F.when(~hit, F.col("start"))).cast("long").alias("n_words"),
                 F.collect_set(F.when(hit, F.struct("start", "length"))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with all their columns."""
    hit = (find_passages(docs, benchmark, n).filter(F.size("hits") > 0)
           .select(F.col("doc_id").alias("_hit_id"), F.col("version").alias("_hit_version")))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(docs["text"]) == hit["_hit_version"]), "left_anti")


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark words, items and verdict for every document of the corpus."""
    found = find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    return found.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
