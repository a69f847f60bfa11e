"""Prefix tree of conversations: which openings they share, and what storing these once saves.

A node is a distinct sequence of first turns, from the root (no turn) on; the conversations that begin
with it are its members. The tree is found from its deepest level up, while its figures are summed:
the conversations that end at a level join the nodes that are left from the level below, equal
sequences are merged into nodes, and these lose their last turn to become rows of the level above.

Few conversations are very long. The subtrees of their late turns are small, so tasks peel these
whole, and only the levels above them take a job each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollpulse.llm.common import stored

#: Levels that fewer than one in so many conversations reach are peeled in whole subtrees ...
RARE = 50
#: ... if none of these has more turns than this, in all its different conversations.
SUBTREE_TURNS = 50_000
#: Numbers of conversations, in order, that are joined into one piece of text before pieces are hashed.
PIECE = 1000
TURN = "struct<a: long, b: long, chars: long>"
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = f"path array<{TURN}>, depth int, node {TURN}, parent {TURN}, conv_id long, " + ", ".join(f"{f} long" for f in FIGURES)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row (conv_id, n_turns, path) per conversation of ``turns`` (conv_id, turn, role, text).

    ``path`` holds for each turn a 128-bit number (a, b) of the sequence up to it, and its code points.
    """
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.length("text").cast("long").alias("chars"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate("ab")])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    numbered = placed.select("conv_id", "depth", *[F.bit_xor(name).over(so_far).alias(name) for name in "ab"], "chars")
    paths = numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "a", "b", "chars"))).alias("path"))
    if conversations is not None:
        paths = conversations.select("conv_id").filter("conv_id is not null").distinct().join(paths, "conv_id", "full")
    path = F.transform(F.coalesce("path", F.array()), lambda turn: F.struct(turn["a"].alias("a"), turn["b"].alias("b"), turn["chars"].alias("chars")))
    return paths.select("conv_id", F.size(path).alias("n_turns"), path.alias("path"))


def _subtree_depth(paths: DataFrame) -> int:
    """The depth from which on subtrees are peeled whole, by tasks."""
    lengths = dict(paths.groupBy("n_turns").count().collect())
    deeper, depth = 0, max(lengths, default=0)
    while depth > 0 and RARE * (deeper + lengths.get(depth, 0)) < sum(lengths.values()):
        deeper += lengths.get(depth, 0)
        depth -= 1
    while depth + 1 < max(lengths, default=0):
        top = F.element_at("path", depth + 1)
        sizes = paths.filter(F.col("n_turns") > depth).groupBy(top["a"], top["b"]).agg(F.sum("n_turns").alias("turns"))
        if sizes.filter(F.col("turns") > SUBTREE_TURNS).isEmpty():
            break
        depth = 2 * depth + 1
    return depth + 1


def peel_subtrees(rows: list[dict], top: int) -> Iterator[dict]:
    """All nodes from depth ``top`` on of conversations (path, conv_id) with at least as many turns.

    Only nodes of depth ``top`` keep their path, as only these are merged further.
    """
    levels: dict[int, dict] = defaultdict(dict)

    def merge(depth: int, path: list[dict], conv_id: int, figures: tuple[int, ...]) -> None:
        key = path[depth - 1]["a"], path[depth - 1]["b"]
        known = levels[depth].get(key)
        levels[depth][key] = (path, min(conv_id, known[1]), [x + y for x, y in zip(figures, known[2])]) if known else (path, conv_id, list(figures))

    for row in rows:
        merge(len(row["path"]), row["path"], row["conv_id"], (1, 0, 0, 0))
    for depth in range(max(levels, default=0), top - 1, -1):
        for path, conv_id, (convs, children, leaves, saved) in levels.pop(depth, {}).values():
            leaves, saved = leaves or 1, saved + (convs - 1) * path[depth - 1]["chars"]
            yield {"path": path[:depth] if depth == top else None, "depth": depth, "node": path[depth - 1],
                   "parent": path[depth - 2] if depth > 1 else None, "conv_id": conv_id,
                   **dict(zip(FIGURES, (convs, children, leaves, saved)))}
            if depth > top:
                merge(depth - 1, path, conv_id, (convs, 1, leaves, saved))


def _whole_subtrees(paths: DataFrame, top: int) -> DataFrame:
    """The nodes from depth ``top`` on."""
    schema = to_arrow_schema(StructType.fromDDL(NODE))

    def peeled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if rows and rows[-1]["path"][top - 1] != row["path"][top - 1]:
                yield pa.RecordBatch.from_pylist(list(peel_subtrees(rows, top)), schema)
                rows = []
            rows.append(row)
        yield pa.RecordBatch.from_pylist(list(peel_subtrees(rows, top)), schema)

    first = F.element_at("path", top)
    return (paths.filter(F.col("n_turns") >= top).select("path", "conv_id", first["a"].alias("a"), first["b"].alias("b"))
            .repartition("a", "b").sortWithinPartitions("a", "b").select("path", "conv_id").mapInArrow(peeled, NODE))


def _merge_level(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level, from rows (path, conv_id and figures) with paths of ``depth`` turns."""
    def at(turn: int):
        return F.element_at("path", turn) if turn > 0 else F.lit(None).cast(TURN)

    convs = F.sum("n_convs")
    saved = F.sum("saved_tokens") + (convs - 1) * (at(depth)["chars"] if depth else 0)
    return rows.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), convs.alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), saved.alias("saved_tokens"),
    ).select("path", F.lit(depth).alias("depth"), at(depth).alias("node"), at(depth - 1).alias("parent"), "conv_id", *FIGURES)


def _digest_ends(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: (a, b, ends_sha256).

    Ids are joined into pieces first, which a task then hashes one after the other without holding them.
    """
    last = F.try_element_at("path", F.lit(-1))
    pieces = (paths.select(F.coalesce(last["a"], F.lit(0)).alias("a"), F.coalesce(last["b"], F.lit(0)).alias("b"), "conv_id")
              .groupBy("a", "b", F.expr(f"conv_id div {PIECE}").alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), sha256(ids.encode())
            yield made(done)
        yield made([(*node, digest.hexdigest())] if node else [])

    def made(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                          names=["a", "b", "ends_sha256"])

    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
            .mapInArrow(hashed, "a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (null first), equal ones by role and text. A null role or text
    counts as empty, rows without conv_id don't count. ``conversations`` (conv_id) may name more
    conversations, which have no turn. Without any conversation there is no node.

    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node above. ``n_leaves``
    counts the childless nodes of the subtree and ``saved_tokens`` the code points that its turns
    repeat: for each node, its members but one times the length of its last text. ``ends_sha256`` is
    the hash of the comma-joined ids of the members that have no further turn.
    """
    paths = stored(conversation_paths(turns, conversations).sortWithinPartitions("n_turns"))
    top = _subtree_depth(paths)
    levels = [stored(_whole_subtrees(paths, top))]
    for depth in range(top - 1, -1, -1):
        left = levels[-1].filter(F.col("depth") == depth + 1).select(
            F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
        ended = paths.filter(F.col("n_turns") == depth).select(
            "path", "conv_id", *[F.lit(int(figure == "n_convs")).cast("long").alias(figure) for figure in FIGURES])
        levels.append(stored(_merge_level(left.unionByName(ended), depth)))
    nodes = levels[0].drop("path")
    for level in levels[1:]:
        nodes = nodes.unionByName(level.drop("path"))
    nodes = nodes.select("*", *[F.coalesce(F.col(own)[name], F.lit(0)).alias(f"{own}_{name}") for own in ("node", "parent") for name in "ab"])
    above = nodes.select(F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), (F.col("depth") + 1).alias("depth"),
                         F.col("conv_id").alias("parent_conv_id"))
    ends = _digest_ends(paths).withColumnsRenamed({"a": "node_a", "b": "node_b"})
    return (nodes.join(above, ["parent_a", "parent_b", "depth"], "left").join(ends, ["node_a", "node_b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", *FIGURES,
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
