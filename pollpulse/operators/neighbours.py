"""Exact nearest neighbours within groups of rows, as a join over cells of nearby vectors.

A tree of cuts, made from a bounded sample of each group, deals the vectors to cells of similar
size. Every asked-for vector is compared with its own cell first. The distance to its farthest
neighbour there tells which other cells can hold a closer one, and only those are searched too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollpulse.session import cut_lineage

#: Vectors that shape the cells, about, over all groups. They decide where cells end, never which neighbours are found.
SAMPLE = 100_000
#: Different vectors that a cell should hold; cells grow once the sample is smaller than the input.
CELL = 4_000
#: Sampled vectors that a cell needs at least.
LEAST_SAMPLED = 50
#: Distances that a task holds at once.
BLOCK = 2_000_000


def cut(points: np.ndarray, leaf: int) -> tuple | None:
    """Cuts (dimension, highest value of the lower side, lower side, upper side) down to ``leaf`` points."""
    if len(points) <= leaf:
        return None
    dimension = int(np.ptp(points, axis=0).argmax())
    values = points[:, dimension]
    if values.min() == values.max():
        return None
    at = min(np.sort(values)[(len(values) - 1) // 2], values[values < values.max()].max())
    lower = values <= at
    return dimension, float(at), cut(points[lower], leaf), cut(points[~lower], leaf)


def cells_of(points: np.ndarray, tree: tuple | None) -> np.ndarray:
    """Number of the cell of each point; cells are numbered from left to right."""
    cells, left, todo = np.zeros(len(points), np.int64), 0, [(tree, np.arange(len(points)))]
    while todo:
        node, rows = todo.pop()
        if node is None:
            cells[rows] = left
            left += 1
            continue
        lower = points[rows, node[0]] <= node[1]
        todo += [(node[3], rows[~lower]), (node[2], rows[lower])]
    return cells


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all of ``b``, exact for equal rows."""
    total = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        total += (a[:, i, None] - b[None, :, i]) ** 2
    return total


def nearest_in_cells(asked: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` + 1 nearest vectors of each asked one (group, cell, vector) in the cell it was sent to."""

    def search(asked: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or own.empty:
            return pd.DataFrame(columns=["group", "vector", "distance", "near", "copies"], dtype=object)
        points = matrix(own["vector"])
        order = np.lexsort(points.T)  # ties don't depend on the order of arrival
        points, copies = points[order], own["copies"].to_numpy()[order]
        queries, taken = matrix(asked["vector"]), min(k + 1, len(points))
        step, rows, distances = max(1, BLOCK // len(points)), [], []
        for at in range(0, len(queries), step):
            apart = squares(queries[at:at + step], points)
            best = np.argpartition(apart, taken - 1, axis=1)[:, :taken]
            rows.append(best)
            distances.append(np.take_along_axis(apart, best, axis=1))
        near = np.concatenate(rows).ravel()
        return pd.DataFrame({"group": asked["group"].iloc[0], "vector": list(np.repeat(queries, taken, axis=0)),
                             "distance": np.concatenate(distances).ravel(), "near": list(points[near]), "copies": copies[near]})

    return asked.groupBy("group", "cell").cogroup(vectors.groupBy("group", "cell")).applyInPandas(
        search, "group int, vector array<double>, distance double, near array<double>, copies long")


def in_order(k: int) -> Column:
    """Collected neighbours by distance, each copy by itself; the asked-for row comes first."""
    found = F.array_sort(F.collect_list(F.struct("distance", "near", "copies")))
    single = F.transform(found, lambda x: F.array_repeat(F.struct(x["distance"], x["near"]), F.least(x["copies"], F.lit(k + 1)).cast("int")))
    return F.slice(F.flatten(single), 1, k + 1)


def nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows (Euclidean) of the same group for each vector that is ``asked`` for.

    ``vectors`` has different vectors only: group int, vector array<double>, copies long, asked boolean.
    Returns group, vector and ``neighbours``, nearest first. Copies of a vector are rows of their own
    at distance 0; one of them is the row asked for and left out. Groups with fewer rows give
    all they have. Ties go to the smaller vector, except where more than ``k`` are equally far in one cell.
    """
    share = max(1, -(-vectors.count() // SAMPLE))
    sample = vectors.filter(F.pmod(F.xxhash64("vector"), F.lit(share)) == 0).select("group", "vector").toPandas()
    leaf = max(CELL // share, LEAST_SAMPLED)
    trees = {group: cut(matrix(own["vector"]), leaf) for group, own in sample.groupby("group")}

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, own in batch.groupby("group"):
                yield own.assign(cell=cells_of(matrix(own["vector"]), trees.get(group)))

    celled = cut_lineage(vectors.mapInPandas(dealt, "group int, vector array<double>, copies long, asked boolean, cell long"))
    asked = celled.filter("asked").select("group", "cell", "vector")
    first = cut_lineage(nearest_in_cells(asked, celled, k))

    size = len(sample["vector"].iloc[0]) if len(sample) else 0
    corners = [f(F.col("vector")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(size)]
    boxes = {group: own.drop(columns="group").to_numpy(float) for group, own in
             celled.groupBy("group", "cell").agg(F.count("*").alias("n"), *corners).drop("n").toPandas().groupby("group")}

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, own in batch.groupby("group"):
                cells, low, high = np.split(boxes[group], [1, 1 + size], axis=1)
                points, reach = matrix(own["vector"]), own["reach"].to_numpy()
                home = cells_of(points, trees.get(group))
                for at in range(0, len(own), step := max(1, BLOCK // len(cells))):
                    part = slice(at, at + step)
                    apart = np.zeros((len(points[part]), len(cells)))
                    for i in range(size):
                        value = points[part, i, None]
                        apart += np.maximum(0, np.maximum(low[None, :, i] - value, value - high[None, :, i])) ** 2
                    row, to = np.nonzero((apart <= reach[part, None] * (1 + 1e-9)) & (home[part, None] != cells[None, :, 0]))
                    if len(row):
                        yield pd.DataFrame({"group": group, "cell": cells[to, 0].astype(np.int64), "vector": list(points[part][row])})

    reach = first.groupBy("group", "vector").agg(in_order(k).alias("found")).select(
        "group", "vector", F.when(F.size("found") > k, F.element_at("found", -1)["distance"]).otherwise(float("inf")).alias("reach"))
    others = reach.mapInPandas(sent, "group int, cell long, vector array<double>")
    found = first.unionByName(nearest_in_cells(others, celled, k)).groupBy("group", "vector").agg(in_order(k).alias("found"))
    return found.select("group", "vector", F.transform(F.slice("found", 2, k), lambda x: x["near"]).alias("neighbours"))
