"""Training corpus from raw documents: five stages, each over all that the one before it kept.

``run`` applies them to the ``documents`` table of a source folder and returns the packed pieces.
Between stages the documents are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm import decontamination, language, near_duplicates, packing, repeated_text
from pollpulse.llm.common import stored, table


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with a letter; where ``lang`` is null it gets the language found, if any can be learnt."""
    model = language.fit_model(docs)
    if not model.languages:
        return docs.filter(language.has_letter("text"))
    found = language.with_language(docs, model, "_language").filter(F.col("_language") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "_language")).drop("_language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing else go."""
    left = repeated_text.remove_repeats(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[columns.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.clean_documents(docs, table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
