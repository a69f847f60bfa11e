"""Softmax gradient boosting as Spark jobs over binned training rows.

Training rows with equal bins and label always have equal scores, so they are first reduced to
distinct cells with a count, kept as blocks of NumPy arrays. A pass sends the growing trees to the
blocks: each partition finds the gradients and nodes of its cells and sums them per (tree, node,
feature, bin), and a tree of reductions adds up the partitions. Only those sums, whose number
doesn't depend on the rows, reach the driver, which picks the splits. The first pass of a round
also adds the trees of the round before to the cells' scores and keeps them in memory, so that
no pass goes through finished trees again.

Trees grow best leaf first. Without a limit on leaves that gives the same tree as growth by level.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pollpulse.operators.trees import (
    GrowSpec, Tree, TreeModel, best_split, bin_names, boost_leaf, boost_score, fit_binning, normalise, route, routing,
)
from pollpulse.session import cut_lineage

# Rounds between two checkpoints of the scores.
ROUNDS_PER_CHECKPOINT = 20

# Cells that one task of a pass takes, and those of a block.
CELLS_PER_TASK = 50_000
CELLS_PER_BLOCK = 10_000

# Partitions whose sums the driver adds up itself; those of more are added up by tasks first.
SUMS_TO_DRIVER = 32


@dataclass
class Block:
    """Cells with equal places in every array: bins (feature × cell), label, rows and class scores."""
    bins: np.ndarray
    label: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


@dataclass
class GrowingTree:
    """A tree whose splits are tried before it is known whether best-first order reaches them.

    ``tried`` holds nodes whose children's best splits are known or on their way; ``best`` holds
    each examined node's best split (None: it stays a leaf).
    """
    spec: GrowSpec
    max_leaves: float = math.inf
    tried: dict[int, tuple[int, int]] = field(default_factory=dict)
    best: dict[int, tuple | None] = field(default_factory=dict)
    totals: dict[int, np.ndarray] = field(default_factory=dict)
    pending: list[int] = field(default_factory=lambda: [1])

    def order(self) -> tuple[dict[int, tuple], list[int]]:
        """Splits that best-first growth takes for certain, and leaves to try next."""
        taken: dict[int, tuple] = {}
        untried: list[int] = []
        leaves = {1: self.best[1]} if self.best.get(1) else {}
        room = self.max_leaves - 1
        while leaves and room > 0:
            n = max(leaves, key=lambda m: (leaves[m][2], -m))
            split = leaves.pop(n)
            room -= 1
            if n not in self.tried:
                untried.append(n)
                continue
            if not untried:
                taken[n] = split
            leaves |= {c: self.best[c] for c in (2 * n, 2 * n + 1) if self.best.get(c)}
        return taken, untried

    def advance(self, count: int) -> dict[int, tuple]:
        """Try splits until some node's sums are needed; returns the splits taken so far.

        ``count`` is the position of the row count among a node's sums.
        """
        while True:
            taken, untried = self.order()
            for n in untried:
                j, b, _, left, right = self.best[n]
                self.tried[n] = (j, b)
                for child, total in ((2 * n, left), (2 * n + 1, right)):
                    self.totals[child] = total
                    deep = self.spec.max_depth is not None and child.bit_length() > self.spec.max_depth
                    if deep or total[count] < max(self.spec.min_split, 2 * self.spec.min_leaf):
                        self.best[child] = None
                    else:
                        self.pending.append(child)
            if self.pending or not untried:
                return taken


def grow_together(trees: Sequence[GrowingTree], sums: Callable[[Sequence[GrowingTree]], list[dict[int, np.ndarray]]],
                  score: Callable[[np.ndarray], np.ndarray], count: int, hess: int | None) -> list[dict[int, tuple]]:
    """Grow trees in shared passes. ``sums`` gives, per tree, the (feature, bin, statistic) sums of
    its pending nodes. Returns each tree's splits ``node: (feature, bin, gain, left, right)``."""
    while any(t.pending for t in trees):
        for t, found in zip(trees, sums(trees)):
            for n in t.pending:
                t.best[n], t.totals[n] = best_split(found[n], score, t.spec, count, hess, range(len(found[n])))
            t.pending = []
            t.advance(count)
    return [t.advance(count) for t in trees]


def pack_cells(cells: DataFrame, d: int) -> DataFrame:
    """Checkpointed binned cells as rows of packed arrays (``bins``, ``label``, ``rows``), in as many tasks as their number needs."""
    tasks = math.ceil(cells.count() / CELLS_PER_TASK) or 1
    spread = cells.coalesce(tasks) if tasks <= cells.rdd.getNumPartitions() else cells.repartition(tasks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CELLS_PER_BLOCK):
                part = batch.slice(at, CELLS_PER_BLOCK)
                bins = np.array([part[name].to_numpy() for name in bin_names(d)], np.int16)
                columns = [bins, part["_y"].to_numpy().astype(np.int16), part["_n"].to_numpy().astype(float)]
                yield pa.RecordBatch.from_pydict({n: [c.tobytes()] for n, c in zip(("bins", "label", "rows"), columns)})

    return spread.mapInArrow(pack, "bins binary, label binary, rows binary")


def _blocks(cells: DataFrame, d: int, k: int) -> RDD:
    """Blocks of binned cells with scores of zero."""
    def unpack(row: Row) -> Block:
        rows = np.frombuffer(row["rows"])
        return Block(np.frombuffer(row["bins"], np.int16).reshape(d, -1), np.frombuffer(row["label"], np.int16), rows,
                     np.zeros((k, len(rows))))

    return pack_cells(cut_lineage(cells), d).rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _gradient_sums(blocks: RDD, trees: Sequence[GrowingTree], d: int, n_bins: int) -> list[dict[int, np.ndarray]]:
    """Sums of gradients, hessians and rows per pending node, feature and bin: one job."""
    plans, slots = [], 0
    for t in trees:
        paths = routing(t.tried)
        slot = np.full(len(paths[0]), -1)
        slot[np.searchsorted(paths[0], t.pending)] = slots + np.arange(len(t.pending))
        slots += len(t.pending)
        plans.append((paths, slot))

    def run(part: Iterator[Block]) -> Iterator[np.ndarray]:
        total = np.zeros((3, d, slots * n_bins))
        for block in part:
            p = np.exp(block.scores - block.scores.max(axis=0))
            p /= p.sum(axis=0)
            for c, (paths, slot) in enumerate(plans):
                if not (slot >= 0).any():
                    continue
                at = slot[route(block.bins.T, paths)]
                used = np.flatnonzero(at >= 0)
                at, pc, rows = at[used] * n_bins, p[c, used], block.rows[used]
                values = ((pc - (block.label[used] == c)) * rows, np.maximum(pc * (1 - pc), 1e-16) * rows, rows)
                for j in range(d):
                    where = at + block.bins[j, used]
                    for i, v in enumerate(values):
                        total[i, j] += np.bincount(where, v, slots * n_bins)
        yield total

    sums = blocks.mapPartitions(run).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= SUMS_TO_DRIVER else 2)
    nodes = iter(sums.reshape(3, d, slots, n_bins).transpose(2, 1, 3, 0))
    return [{n: next(nodes) for n in t.pending} for t in trees]


def _with_scores(blocks: RDD, members: list[tuple]) -> RDD:
    """Blocks with the values of ``members`` added to their scores, kept once a pass has read them."""
    def add(block: Block) -> Block:
        scores = block.scores.copy()
        for c, paths, values in members:
            scores[c] += values[route(block.bins.T, paths)]
        return Block(block.bins, block.label, block.rows, scores)

    return blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK)


def boosted_trees(train: DataFrame, features: Sequence[str], label: str, rounds: int, rate: float,
                  max_depth: int | None, l1: float = 0.0, l2: float = 1.0, max_leaves: int | None = None,
                  min_leaf: float = 1.0, min_child_hess: float = 1.0, importance: str = "mean_gain",
                  max_bins: int = 32) -> TreeModel:
    """Softmax gradient boosting: one tree per class and round (Chen and Guestrin, 2016).

    With ``max_leaves``, trees grow best leaf first up to that size (Ke et al., 2017).
    """
    features = list(features)
    d = len(features)
    classes = sorted(r[0] for r in train.select(label).distinct().collect())
    k = len(classes)
    binning = fit_binning(train, features, max_bins)
    index = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    blocks = _blocks(train.select(*binning.bin_columns(), index[F.col(label)].alias("_y")).groupBy(
        *bin_names(d), "_y").agg(F.count("*").alias("_n")), d, k)
    before = None
    spec = GrowSpec(max_depth=max_depth, min_leaf=min_leaf, min_split=2 * min_leaf, min_child_hess=min_child_hess)
    leaf = boost_leaf(l1, l2, rate)
    members: list[tuple[Tree, float, int]] = []
    gain_total, gain_count = np.zeros(d), np.zeros(d)
    for r in range(rounds):
        growing = [GrowingTree(spec, max_leaves or math.inf) for _ in classes]
        grown = grow_together(growing, lambda trees: _gradient_sums(blocks, trees, d, binning.n_bins),
                              boost_score(l1, l2), count=2, hess=1)
        if before:
            before.unpersist()
        added = []
        for c, (splits, state) in enumerate(zip(grown, growing)):
            paths = routing(splits)
            tree = Tree({n: (j, b, binning.edges[j][b], g) for n, (j, b, g, _, _) in splits.items()},
                        {int(n): leaf(state.totals[n]) for n in paths[0] if n not in splits})
            members.append((tree, 1.0, c))
            added.append((c, paths, np.array([0.0 if n in splits else tree.leaves[n][0] for n in paths[0]])))
            gains, count = tree.gains_by_feature(d)
            gain_total += gains
            gain_count += count
        if r < rounds - 1:
            before, blocks = blocks, _with_scores(blocks, added)
            if r % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                blocks.checkpoint()
    blocks.unpersist()
    gains = gain_total / np.maximum(gain_count, 1) if importance == "mean_gain" else gain_total
    return TreeModel(features, classes, "boost", members, normalise(gains, features))
