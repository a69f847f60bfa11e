"""Quality rules whose strictness is set by labelled documents at a controlled risk.

Each text is measured, and its measures become one severity: the number of strictness levels
at which some rule would reject it. Per stratum, the levels are tested from lax to strict on
labelled good documents: a level is certified while an exact binomial test shows that it
rejects at most ``limit`` of them. The error of all tests together stays below ``error``: the
levels form a fixed sequence that ends at the first failure, and the strata share the error.
Of the certified levels, the one that best separates bad from good documents is used.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import WORDS, Numbering, map_batches, stored, table

SYMBOLS = "#*$%&|<>"
LEVELS = 16
#: Rules as (measure, cutoff at the laxest level, cutoff at the strictest); above it a text is rejected.
RULES = (
    ("n_symbols / n_words", 1.0, 0.05),
    ("n_dup_lines / n_lines", 0.9, 0.15),
    ("n_repeat_words / n_words", 0.2, 0.05),
    ("word_chars / n_words", 25.0, 12.0),
    ("n_words / word_chars", 0.6, 0.35),
)


def repeated_words(words: np.ndarray, n: int = 5) -> int:
    """Words inside windows of ``n`` words that occur at least twice; ``words`` holds word numbers."""
    if len(words) <= n:
        return 0
    window, have = words, 1
    while have < n:  # numbers of windows of 2, 4, ... words, and then of n
        step = min(have, n - have)
        left, right = window[:len(window) - step], window[step:]
        window = np.unique(left * (int(window.max()) + 1) + right, return_inverse=True)[1]
        have += step
    again = np.flatnonzero(np.bincount(window)[window] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + n, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a whole text."""
    text = text or ""
    words = re.findall(WORDS, text)
    lines = [line for line in text.split("\n") if re.search(WORDS, line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(Numbering().of(words)))


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """The measures of each row of ``docs`` (doc_id, text, ``stratum``); a null text has none but zeros."""
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

    def measured(columns: dict[str, list]) -> dict[str, list]:
        made = list(zip(*map(measure_text, columns["text"]), strict=True)) or [[]] * len(names)
        return {"doc_id": columns["doc_id"], "stratum": columns["stratum"], **dict(zip(names, made, strict=True))}

    rows = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    return map_batches(rows, measured, "doc_id long, stratum string, " + ", ".join(f"{n} long" for n in names))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _number_below(cutoffs: np.ndarray, value: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cutoffs.tolist())), lambda cutoff: value > cutoff))


def severity() -> Column:
    """The number of levels at which some rule rejects the text (0 to LEVELS)."""
    levels = []
    for measure, lax, strict in RULES:
        cutoffs = np.geomspace(lax, strict, LEVELS)
        value = F.coalesce(F.expr(f"try_divide({measure.replace(' / ', ', ')})"), F.lit(0.0))
        levels.append(_number_below(cutoffs, value))
    return F.greatest(*levels)


def at_most(rejected: int, good: int, limit: float) -> float:
    """P(X <= rejected) for X binomial(good, limit): small if the true rate is surely below ``limit``."""
    k = np.arange(rejected + 1)
    terms = np.array([math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) for i in k.tolist()])
    return float(np.exp(terms + k * math.log(limit) + (good - k) * math.log1p(-limit)).sum())


def choose_level(good: np.ndarray, bad: np.ndarray, limit: float, error: float) -> int:
    """The severity from which texts are rejected; LEVELS + 1 if no level is certified.

    ``good`` and ``bad`` count a stratum's labelled texts by severity.
    """
    best, gain = LEVELS + 1, 0.0
    for level in range(LEVELS, 0, -1):  # severity LEVELS fails even the laxest level
        rejected = int(good[level:].sum())
        if not good.sum() or at_most(rejected, int(good.sum()), limit) > error:
            break
        now = bad[level:].sum() / max(bad.sum(), 1) - rejected / good.sum()
        if now > gain:
            best, gain = level, now
    return best


def fit_levels(measures: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> dict[str, int]:
    """The rejecting severity of each stratum, from labels (doc_id, quality: 1 good, 0 bad).

    Labels without a document, and null labels, don't count. What reaches the driver is a
    number per stratum, label and severity.
    """
    counts = (measures.filter(~base_failed()).select("doc_id", "stratum", severity().alias("severity"))
              .join(labels.select("doc_id", "quality").filter("quality in (0, 1)"), "doc_id")
              .groupBy("stratum", "quality", "severity").count().collect())
    strata: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((2, LEVELS + 1), np.int64))
    for row in counts:
        strata[row["stratum"]][row["quality"], row["severity"]] = row["count"]
    return {name: choose_level(n[1], n[0], limit, error / len(strata)) for name, n in strata.items()}


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                    limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Measures and verdict of every row of ``docs``; strata without labelled texts reject none."""
    measures = stored(measure_documents(docs, stratum))
    levels = fit_levels(measures, labels, limit, error)
    used = F.lit(LEVELS + 1)
    for name, level in levels.items():
        used = F.when(F.col("stratum") == name, level).otherwise(used)
    return measures.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & (severity() < used))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    judged = judge_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
