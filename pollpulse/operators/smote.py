"""SMOTE oversampling (Chawla et al., 2002) as Spark jobs.

Every class is grown to the size of the largest by synthetic rows, each on the segment
between a real row and one of its ``k`` nearest same-class rows (Euclidean).

Synthetic row i of a class takes base row ``h(i) mod size`` (rows numbered by sample key
with a distributed rank), neighbour ``h'(i) mod k`` and gap ``u(i)`` in [0, 1), all from
seeded hashes, so the output does not depend on partitioning. Neighbours are exact and are
looked for only where a base row was drawn.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.operators.neighbours import nearest_neighbours
from pollpulse.operators.sampling import global_rank, sample_key
from pollpulse.session import cut_lineage

#: Parts into which the draws of one vector are split when they meet its neighbours.
SALTS = 16


def smote(train: DataFrame, cols: Sequence[str], label: str = "label", k: int = 5, seed: int = 42,
          key: str = "user_id") -> DataFrame:
    """Real rows (``synthetic`` false) followed by synthetic rows (``key`` null) per class."""
    cols = list(cols)
    spark = train.sparkSession
    real = train.select(key, F.col(label).alias("label"), *[F.col(c).cast("double").alias(c) for c in cols])
    sizes = {r["label"]: r["count"] for r in real.groupBy("label").count().collect()}
    target = max(sizes.values(), default=0)
    rows = real.select(key, "label", F.lit(False).alias("synthetic"), *cols)
    short = {cls: size for cls, size in sizes.items() if size < target}
    if not short:
        return rows

    def draws(cls: int, size: int) -> DataFrame:
        def drawn(offset: int, below: int):
            return F.pmod(F.xxhash64(F.lit(seed + offset), F.lit(int(cls)), F.col("id")), F.lit(below))

        return spark.range(target - size).select(
            F.lit(int(cls)).alias("group"), drawn(0, size).alias("_row"), drawn(1, max(min(k, size - 1), 1)).alias("_nb"),
            (drawn(2, 1 << 30) / float(1 << 30)).alias("_gap"), F.pmod("id", F.lit(SALTS)).alias("_salt"))

    keyed = real.filter(F.col("label").isin(list(short))).withColumn("_k", sample_key(F.col(key), seed))
    numbered = cut_lineage(global_rank(keyed, "_k", ["label"], out="_row").select(
        F.col("label").cast("int").alias("group"), "_row", F.array(*cols).alias("vector")))
    base = cut_lineage(reduce(DataFrame.unionByName, [draws(*one) for one in short.items()]).join(numbered, ["group", "_row"]))
    asked = base.select("group", "vector", F.lit(True).alias("asked"), F.lit(0).alias("copies"))
    vectors = cut_lineage(numbered.select("group", "vector", F.lit(False).alias("asked"), F.lit(1).alias("copies")).unionByName(asked)
                          .groupBy("group", "vector").agg(F.sum("copies").alias("copies"), F.max("asked").alias("asked")))
    near = nearest_neighbours(vectors, k).withColumn("_salt", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)])))
    other = F.coalesce(F.get("neighbours", F.col("_nb").cast("int")), "vector")
    made = base.join(near, ["group", "vector", "_salt"]).select(
        F.lit(None).cast(real.schema[key].dataType).alias(key), F.col("group").cast(real.schema["label"].dataType).alias("label"),
        F.lit(True).alias("synthetic"),
        *[(F.col("vector")[i] + F.col("_gap") * (other[i] - F.col("vector")[i])).alias(c) for i, c in enumerate(cols)])
    return rows.unionByName(made)
