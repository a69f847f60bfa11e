"""Random forests of deep Gini trees as Spark jobs over binned training rows.

Rows with equal bins and label are alike to every tree, so they are first reduced to distinct
cells with a count. A bootstrap sample of the rows draws a cell a Poisson number of times, with
that count as its mean. Nodes that hold many cells are split in passes shared by all trees: each
partition sums its cells per (tree, node, feature, bin, class), and only those sums reach the
driver. Once a node holds few enough cells, they are sent to one task that grows the rest of the
branch in memory (Panda et al., 2009), so that the number of passes doesn't follow from the
number of nodes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pollpulse.operators.boosting import SUMS_TO_DRIVER, pack_cells
from pollpulse.operators.trees import FlatTree, TreeModel, bin_names, fit_binning, normalise, route, routing
from pollpulse.session import cut_lineage

# Cells of a node that one task takes to grow the branch below it.
CELLS_PER_BRANCH = 200_000

# Nodes whose sums are held at once, by a pass or by a task that grows a branch.
NODES_PER_PASS = 2_000

BRANCH_SCHEMA = "tree int, nodes binary, features binary, cuts binary, gains binary, counts binary"


def class_sums(bins: np.ndarray, label: np.ndarray, draws: np.ndarray, at: np.ndarray, nodes: int, n_bins: int,
               k: int) -> np.ndarray:
    """Draws per node, feature, bin and class of cells that lie in the nodes ``at``."""
    size = nodes * n_bins * k
    return np.stack([np.bincount((at * n_bins + b) * k + label, draws, size).reshape(nodes, n_bins, k) for b in bins], 1)


def choose_splits(sums: np.ndarray, tried: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best split by Gini impurity as feature (−1: none), bin and gain.

    A node chooses among ``tried`` random features, not counting those with one value in the node.
    """
    left = np.cumsum(sums, axis=2)
    total = left[:, :1, -1:]
    right = total - left
    n_left, n_right = left.sum(axis=3), right.sum(axis=3)
    possible = (n_left > 0) & (n_right > 0)
    purity = (left ** 2).sum(axis=3) / np.maximum(n_left, 1) + (right ** 2).sum(axis=3) / np.maximum(n_right, 1)
    gains = np.where(possible, purity - (total ** 2).sum(axis=3) / np.maximum(total.sum(axis=3), 1), -np.inf)
    order = np.where(possible.any(axis=2), rng.random(gains.shape[:2]), np.inf).argsort(axis=1).argsort(axis=1)
    best = np.where(order < tried, gains.max(axis=2), -np.inf)
    feature = best.argmax(axis=1)
    row = np.arange(len(sums))
    gain = best[row, feature]
    return np.where(gain > 1e-9, feature, -1), gains[row, feature].argmax(axis=1), gain


def grow_branch(bins: np.ndarray, label: np.ndarray, draws: np.ndarray, root: int, n_bins: int, k: int, tried: int,
                max_depth: int, seed: Sequence[int]) -> list[np.ndarray]:
    """Node numbers, features (−1: leaf), bins, gains and class counts of the branch below ``root``."""
    found = []
    waiting = [(np.array([root]), np.zeros(len(label), np.int64), np.arange(len(label)))]
    while waiting:
        nodes, at, cells = waiting.pop()
        sums = class_sums(bins[:, cells], label[cells], draws[cells], at, len(nodes), n_bins, k)
        feature, cut, gain = choose_splits(sums, tried, np.random.default_rng([*seed, nodes[0]]))
        if int(nodes[0]).bit_length() > max_depth:
            feature[:] = -1
        found.append((nodes, feature, cut, gain, sums[:, 0].sum(axis=1)))
        split = feature >= 0
        inner = split[at]
        at, cells = at[inner], cells[inner]
        at = 2 * (np.cumsum(split) - 1)[at] + (bins[feature[at], cells] > cut[at])
        children = np.stack([2 * nodes[split], 2 * nodes[split] + 1], 1).ravel()
        for first in range(0, len(children), NODES_PER_PASS):
            some = (at >= first) & (at < first + NODES_PER_PASS)
            waiting.append((children[first:first + NODES_PER_PASS], at[some] - first, cells[some]))
    return [np.concatenate(column) for column in zip(*found)]


def _cells_of(row: Row | dict, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Bins, labels and counts of a block of cells, and a number that follows from its content."""
    bins = np.frombuffer(row["bins"], np.int16).reshape(d, -1)
    return bins, np.frombuffer(row["label"], np.int16), np.frombuffer(row["rows"]), zlib.crc32(row["bins"])


def _top_sums(blocks: DataFrame, top: dict[int, dict], nodes: list[tuple[int, int]], d: int, n_bins: int, k: int,
              seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Class sums of (tree, node) pairs and the number of cells drawn in each: one job."""
    places: dict[int, tuple] = {}
    for i, (t, n) in enumerate(nodes):
        if t not in places:
            paths = routing(top[t])
            places[t] = paths, np.full(len(paths[0]), -1)
        places[t][1][np.searchsorted(places[t][0][0], n)] = i

    def run(rows: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sums, cells = np.zeros((len(nodes), d, n_bins, k)), np.zeros(len(nodes))
        for row in rows:
            bins, label, counts, number = _cells_of(row, d)
            for t, (paths, place) in places.items():
                draws = np.random.default_rng([seed, t, number]).poisson(counts)
                at = place[route(bins.T, paths)]
                used = (at >= 0) & (draws > 0)
                own, at = np.unique(at[used], return_inverse=True)
                sums[own] += class_sums(bins[:, used], label[used], draws[used], at, len(own), n_bins, k)
                cells[own] += np.bincount(at, minlength=len(own))
        yield sums, cells

    parts = blocks.rdd.mapPartitions(run)
    return parts.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), 1 if parts.getNumPartitions() <= SUMS_TO_DRIVER else 2)


def random_forest(train: DataFrame, features: Sequence[str], label: str, n_trees: int = 100, max_depth: int = 30,
                  max_features: int | None = None, seed: int = 42, max_bins: int = 128) -> TreeModel:
    """Forest of Gini trees on bootstrap samples.

    Each split chooses among ``max_features`` random features, by default √d rounded up.
    """
    features = list(features)
    d = len(features)
    tried = max_features or math.ceil(math.sqrt(d))
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    binning = fit_binning(train, features, max_bins)
    n_bins, edges = binning.n_bins, binning.edges
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    cells = cut_lineage(train.select(*binning.bin_columns(), index[F.col(label)].alias("_y")).groupBy(
        *bin_names(d), "_y").agg(F.count("*").alias("_n")).sortWithinPartitions(*bin_names(d), "_y"))
    blocks = cut_lineage(pack_cells(cells, d))

    top: dict[int, dict[int, tuple[int, int]]] = {t: {} for t in range(n_trees)}
    parts: dict[int, list] = {t: [] for t in range(n_trees)}
    waiting = [(t, 1) for t in range(n_trees)]
    branches = waiting if cells.count() <= CELLS_PER_BRANCH else []
    while waiting and waiting is not branches:
        nodes, waiting = waiting[:NODES_PER_PASS], waiting[NODES_PER_PASS:]
        sums, held = _top_sums(blocks, top, nodes, d, n_bins, k, seed)
        feature, cut, gain = choose_splits(sums, tried, np.random.default_rng([seed, *nodes[0]]))
        for i, (t, n) in enumerate(nodes):
            if held[i] <= CELLS_PER_BRANCH:
                branches.append((t, n))
                continue
            j = int(feature[i]) if n.bit_length() <= max_depth else -1
            parts[t].append([np.array([x]) for x in (n, j, cut[i], gain[i])] + [sums[i, 0].sum(axis=0)[None]])
            if j >= 0:
                top[t][n] = (j, int(cut[i]))
                waiting += [(t, 2 * n), (t, 2 * n + 1)]

    roots: dict[int, list[int]] = {}
    for t, n in branches:
        roots.setdefault(t, []).append(n)
    paths = {t: routing(top[t]) for t in roots}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bins, y, counts, number = _cells_of(row, d)
                for t, own in roots.items():
                    draws = np.random.default_rng([seed, t, number]).poisson(counts)
                    node = paths[t][0][route(bins.T, paths[t])]
                    used = [np.flatnonzero((node == n) & (draws > 0)) for n in own]
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([t] * len(own), pa.int32()), "root": pa.array(own, pa.int64()),
                        "bins": [bins[:, u].tobytes() for u in used], "label": [y[u].tobytes() for u in used],
                        "rows": [draws[u].astype(float).tobytes() for u in used]})

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        t, root = (x.as_py() for x in key)
        bins, y, draws = (np.concatenate(column, axis=-1) for column in zip(*[_cells_of(r, d)[:3] for r in table.to_pylist()]))
        grown = grow_branch(bins, y, draws, root, n_bins, k, tried, max_depth, (seed, t))
        return pa.table({"tree": pa.array([t], pa.int32())} | {
            name: [x.astype(kind).tobytes()] for name, x, kind in zip(
                ("nodes", "features", "cuts", "gains", "counts"), grown, (np.int64, np.int64, np.int64, float, float))})

    dealt = blocks.mapInArrow(deal, "tree int, root bigint, bins binary, label binary, rows binary")
    for r in dealt.repartition(len(branches), "tree", "root").groupBy("tree", "root").applyInArrow(
            grow, BRANCH_SCHEMA).collect():
        parts[r["tree"]].append([np.frombuffer(r[c], np.int64) for c in ("nodes", "features", "cuts")]
                                + [np.frombuffer(r["gains"]), np.frombuffer(r["counts"]).reshape(-1, k)])

    importance, members = np.zeros(d), []
    for t in range(n_trees):
        nodes, feature, cut, gain, counts = (np.concatenate(column) for column in zip(*parts[t]))
        inner = feature >= 0
        gains = np.bincount(feature[inner], gain[inner], d)
        importance += gains / (gains.sum() or 1)
        members.append((FlatTree.of(nodes, feature, cut, edges, counts), 1.0, 0))
    return TreeModel(features, classes, "vote", members, normalise(importance, features))
