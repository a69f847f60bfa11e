"""Removal of long passages that an earlier document already holds, to the byte.

A passage repeats if a string of ``LENGTH`` bytes also starts in a document with a smaller id.
The corpus is cut into packs of documents. Each pack gets an array of its suffixes, cut to that
length and sorted by fingerprint; packs with few suffixes share one. The arrays form a logarithmic
family: an array joins the levels by merging with those of its own size, so that few levels hold
all, and the suffixes of every pack are scanned against them for the smallest document that has
the same.

Most suffixes occur once and need not be compared. So a first step looks only at anchors: in any
``LENGTH`` bytes, the ``ANCHOR`` bytes with the least hash. Equal strings have equal anchors,
therefore only strings whose anchor occurs again go into the suffix arrays.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pollpulse.llm.common import release_memory, stored, table

LENGTH, ANCHOR = 50, 16
#: Bytes of text in a pack, except for a single longer document.
PACK_BYTES = 3_000_000
#: Bytes of the corpus per range of anchors, and per partition. The partitions are numbered by hand: their
#: few compressed bytes would make Spark join too many of them into one task.
RANGE_BYTES = 6_000_000
#: A range's suffixes are compared in this many shares, one after the other, to save memory.
SHARES = 8
#: Bytes that the runs of several packs must have together before they are sorted as one array.
ARRAY_BYTES = 2_000_000
#: Positions whose hashes are computed at a time, so that they stay in a processor's cache.
BLOCK = 1 << 15
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _squeeze(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array).tobytes(), 3)


def _expand(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``data`` must end in padding."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x[:-step] |= x[step:] << np.uint64(8 * step)
    return x


def fingerprints(eights: np.ndarray, at: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes from each position ``at`` on."""
    made = np.full(len(at), length, np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        made = _mix(made * _GOLDEN + eights[at + step])
    return made


def strings_by_anchor(eights: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring string starts that share an anchor: first start, number, anchor's hash.

    ``ends`` holds where each document ends; a string lies within one document. The leftmost of
    equal least hashes is the anchor, which depends on the string's bytes alone.
    """
    n, parts, windows = len(eights) - LENGTH - 8, [], LENGTH - ANCHOR + 1
    hashes = np.empty(n + windows - 1, np.uint64)
    for begin in range(0, n, BLOCK):
        size = min(BLOCK, n - begin)
        own = eights[begin:begin + size + windows + 7]
        own = hashes[begin:begin + size + windows - 1] = _mix(own[:-8] * _GOLDEN + own[8:])
        least = (own & np.uint64(2**64 - 2**32)) | np.arange(len(own), dtype=np.uint64)  # ties go to the left
        covered = 1
        while covered < windows:
            step = min(covered, windows - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        parts.append((least & np.uint64(2**32 - 1)).astype(np.int64) + begin)
    place = np.concatenate([*parts, np.zeros(1, np.int64)])
    inside = np.zeros(len(place) + 1, np.int8)
    begins = np.r_[0, ends[:-1]]
    long = ends - begins >= LENGTH
    inside[begins[long]] = 1
    inside[ends[long] - LENGTH + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    anchors = place[starts]
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(starts) else starts
    return starts[first], np.diff(np.r_[first, len(starts)]), hashes[anchors[first]]


class SuffixLevels:
    """Sorted suffix arrays with the smallest document of each suffix, merged when equal in size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> None:
        """Add a pack's suffixes, which must be sorted."""
        new = self._distinct(suffixes, docs)
        while self.levels and len(self.levels[-1][0]) < 2 * len(new[0]):
            old = self.levels.pop()
            suffixes, docs = np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]])
            order = np.argsort(suffixes, kind="stable")  # merges the two sorted halves
            new = self._distinct(suffixes[order], docs[order])
        self.levels.append(new)

    @staticmethod
    def _distinct(suffixes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]]) if len(suffixes) else np.zeros(0, np.int64)
        return suffixes[first], np.minimum.reduceat(docs, first) if len(first) else docs

    def earlier(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Whether a document before ``docs`` has the suffix; the suffixes must be sorted."""
        found = np.zeros(len(suffixes), bool)
        for level, owners in self.levels:
            if len(level):
                at = np.searchsorted(level, suffixes).clip(max=len(level) - 1)
                found |= (level[at] == suffixes) & (owners[at] < docs)
        return found


def pack_texts(docs: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Rows of many documents each: pack, doc_ids, sizes in bytes, their compressed texts, and in
    ``others`` the other columns, row by row.

    A null text is empty. Documents with a null id come before all others.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select("doc_id", "text", F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`") for c in others]).alias("others"))
    spark_schema = StructType.fromDDL("doc_ids array<long>, sizes array<long>, texts binary")
    spark_schema = spark_schema.add("others", ArrayType(rows.schema["others"].dataType))
    schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[bytes] = []
        rest: list[dict] = []
        size = 0

        def packed() -> pa.RecordBatch:
            row = [[ids[:]], [list(map(len, texts))], [zstandard.compress(b"".join(texts), 3)], [rest]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text, other in zip(*batch.columns, strict=True):
                text = (text.as_py() or "").encode()
                if texts and size + len(text) > pack_bytes:
                    yield packed()
                    ids, texts, rest, size = [], [], [], 0
                ids.append(doc_id.as_py())
                texts.append(text)
                rest.append(other.as_py())
                size += len(text)
        if texts:
            yield packed()

    return stored(rows.mapInArrow(run, spark_schema).withColumn("pack", F.monotonically_increasing_id()))


class Pack:
    """The texts of one pack in a row, with padding, and its documents."""

    def __init__(self, row: dict):
        self.ids = np.array([-2**63 if i is None else i for i in row["doc_ids"]], np.int64)
        self.ends = np.cumsum(row["sizes"], dtype=np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["texts"]) + bytes(LENGTH + 8), np.uint8)

    def strings(self, ranges: int) -> tuple[np.ndarray, ...]:
        """Runs of strings sorted by anchor: start, number, anchor, and where each range begins."""
        eights = _eights(self.data)
        starts, counts, anchors = strings_by_anchor(eights, self.ends)
        anchors = _mix(anchors * _GOLDEN)  # least hashes are small; ranges need even ones
        order = np.argsort(anchors, kind="stable")
        anchors = anchors[order]
        of_range = ((anchors >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        return eights, starts[order], counts[order], anchors, np.searchsorted(of_range, np.arange(ranges + 1, dtype=np.uint64))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
    release_memory()


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repeated_anchors(packs: DataFrame, ranges: int) -> DataFrame:
    """Per pack and range, a bit for each distinct anchor in order: whether it occurs again."""
    sent = pa.schema([("part", pa.int32()), ("pack", pa.int64()), ("anchors", pa.binary()), ("again", pa.binary())])
    answer = pa.schema([("pack", pa.int64()), ("part", pa.int32()), ("again", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, _, _, anchors, edges = Pack(row).strings(ranges)
            first = _firsts(anchors)
            twice = np.diff(first, append=len(anchors)) > 1
            anchors, edges = anchors[first], np.searchsorted(first, edges)
            rows = []
            for part in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[part], edges[part + 1])
                rows.append((part, row["pack"], _squeeze(np.diff(anchors[own], prepend=np.uint64(0))), _squeeze(np.packbits(twice[own]))))
            yield _batch(sent, rows)

    def look(group: pa.Table) -> pa.Table:
        own = [np.cumsum(_expand(x.as_py(), np.uint64), dtype=np.uint64) for x in group["anchors"]]
        every = np.concatenate(own)
        order = np.argsort(every)
        same = every[order[1:]] == every[order[:-1]]
        twice = np.zeros(len(every), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        rows, begin = [], 0
        for pack, part, anchors, again in zip(group["pack"].to_pylist(), group["part"].to_pylist(), own, group["again"], strict=True):
            marked = np.unpackbits(_expand(again.as_py(), np.uint8), count=len(anchors)).astype(bool)
            rows.append((pack, part, _squeeze(np.packbits(marked | twice[begin:begin + len(anchors)]))))
            begin += len(anchors)
        return pa.Table.from_batches([_batch(answer, rows)])

    return (packs.mapInArrow(send, "part int, pack long, anchors binary, again binary")
            .repartition(ranges, "part").groupBy("part").applyInArrow(look, "pack long, part int, again binary"))


def suffix_arrays(counts_of: Sequence[np.ndarray], docs_of: Iterable[pa.Scalar], texts_of: Iterable[pa.Scalar],
                  least: int = ARRAY_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Per array: the sizes of its runs, their documents, all suffixes, and room for a mark on each.

    Packs share an array until it has ``least`` bytes: the larger a corpus, the less of each pack
    lies in one range, and an array for each would cost more than its suffixes.
    """
    joined, size = [], 0
    for i, (counts, docs, texts) in enumerate(zip(counts_of, docs_of, texts_of, strict=True), 1):
        joined.append((counts, _expand(docs.as_py(), np.int64), zstandard.decompress(texts.as_py())))
        size += len(joined[-1][2])
        if size < least and i < len(counts_of):
            continue
        counts, docs = (np.concatenate([x[c] for x in joined]) for c in (0, 1))
        data = np.frombuffer(b"".join([*(x[2] for x in joined), bytes(8)]), np.uint8)
        begins = np.cumsum(counts + LENGTH - 1) - counts - LENGTH + 1
        at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        yield counts, docs, fingerprints(_eights(data), at), np.zeros(len(at), bool)
        joined, size = [], 0


def repeated_strings(packs: DataFrame, again: DataFrame, ranges: int) -> DataFrame:
    """Per pack, the runs of string starts (``at``, and a bit for each start in ``hits``) that an
    earlier document has.

    Within a pack, equal runs are sent once, with the smallest document that has them; those of
    later documents of the pack are known to be repeats at once. A passage in a large share of
    all documents thus costs one run a pack.
    """
    sent = pa.schema([("part", pa.int32()), ("pack", pa.int64()), ("counts", pa.binary()), ("docs", pa.binary()),
                      ("texts", pa.binary()), ("at", pa.binary()), ("run", pa.binary())])
    answer = pa.schema([("pack", pa.int64()), ("at", pa.binary()), ("hits", pa.binary())])
    marks = again.groupBy("pack").agg(F.collect_list(F.struct("part", "again")).alias("marks"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = Pack(row)
            eights, starts, counts, anchors, edges = pack.strings(ranges)
            first = _firsts(anchors)
            places = np.searchsorted(first, edges)
            again = np.zeros(len(first), bool)  # a bit for each distinct anchor
            for m in row["marks"] or ():
                own = slice(places[m["part"]], places[m["part"] + 1])
                again[own] = np.unpackbits(_expand(m["again"], np.uint8), count=own.stop - own.start)
            marked = np.flatnonzero(np.repeat(again, np.diff(first, append=len(anchors))))
            part = np.searchsorted(edges, marked, "right") - 1
            at, n = starts[marked], counts[marked]
            docs = pack.ids[np.searchsorted(pack.ends, at, "right")]
            # First and last string cover the whole run, so their fingerprints identify it.
            content = fingerprints(eights, at) * _GOLDEN + fingerprints(eights, at + n - 1) + n.astype(np.uint64)
            order = np.lexsort((docs, content, part))
            content, docs, at, n = content[order], docs[order], at[order], n[order]
            edges = np.searchsorted(part, np.arange(ranges + 1))
            rows = []
            for part in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[part], edges[part + 1])
                first = _firsts(content[own])
                run = np.repeat(np.arange(len(first)), np.diff(first, append=own.stop - own.start))
                first += own.start
                later = docs[own] > docs[first][run]
                sizes = n[first] + LENGTH - 1
                offsets = np.repeat(at[first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows.append((part, row["pack"], _squeeze(n[first].astype(np.uint8)), _squeeze(docs[first]), _squeeze(pack.data[offsets]),
                             _squeeze(at[own].astype(np.int64)), _squeeze(np.where(later, -1 - run, run).astype(np.int32))))
            yield _batch(sent, rows)

    def scan(group: pa.Table) -> pa.Table:
        counts_of = [_expand(c.as_py(), np.uint8).astype(np.int64) for c in group["counts"]]
        runs = list(suffix_arrays(counts_of, group["docs"], group["texts"]))
        for share in range(SHARES):
            levels, arrays = SuffixLevels(), []
            for counts, docs, suffixes, _ in runs:
                own = np.flatnonzero(suffixes % np.uint64(SHARES) == share)
                own = own[np.argsort(suffixes[own])]
                arrays.append((own, suffixes[own], docs[np.searchsorted(np.cumsum(counts), own, "right")]))
                levels.add(*arrays[-1][1:])
            for (own, suffixes, docs), (_, _, _, found) in zip(arrays, runs, strict=True):
                found[own] = levels.earlier(suffixes, docs)
        bits = []
        for counts, _, _, found in runs:
            shift = (np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint64)
            bits.append(np.add.reduceat(found.astype(np.uint64) << shift, np.cumsum(counts) - counts))
        bits, rows, begin = np.concatenate(bits), [], 0
        for pack, at, run, counts in zip(group["pack"].to_pylist(), group["at"], group["run"], counts_of, strict=True):
            every = (np.uint64(1) << counts.astype(np.uint64)) - np.uint64(1)
            run, at = _expand(run.as_py(), np.int32), _expand(at.as_py(), np.int64)
            of = np.where(run < 0, -1 - run, run)
            hits = np.where(run < 0, every[of], bits[begin + of])
            begin += len(counts)
            if hits.any():
                rows.append((pack, _squeeze(at[hits > 0]), _squeeze(hits[hits > 0])))
        return pa.Table.from_batches([_batch(answer, rows)])

    marked = packs.repartition(ranges, "pack").join(marks.repartition(ranges, "pack"), "pack", "left")  # as below, so that one shuffle serves both
    return (marked.mapInArrow(send, "part int, pack long, counts binary, docs binary, texts binary, at binary, run binary")
            .repartition(ranges, "part").groupBy("part").applyInArrow(scan, "pack long, at binary, hits binary"))


def remove_repeats(docs: DataFrame, pack_bytes: int = PACK_BYTES, range_bytes: int = RANGE_BYTES,
                   with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` without the passages of earlier documents.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256, the ``text`` that is left, and a
    struct ``others`` of the other columns. Strings are judged on the input. Characters of which
    only some bytes are left go from ``text``, not from the digest. Null texts are empty. Rows
    that share an id count as one document, so what they have in common stays. ``text`` is null
    without ``with_text``.
    """
    packs = pack_texts(docs, pack_bytes)
    total = packs.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(1, math.ceil(total / range_bytes))
    found = repeated_strings(packs, repeated_anchors(packs, ranges), ranges)
    hits = found.groupBy("pack").agg(F.collect_list(F.struct("at", "hits")).alias("found"))
    spark_schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    spark_schema = spark_schema.add("others", packs.schema["others"].dataType.elementType)
    schema = to_arrow_schema(spark_schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = Pack(row)
            change = np.zeros(len(pack.data) + 1, np.int32)
            for part in row["found"] or ():
                at, bits = _expand(part["at"], np.int64), _expand(part["hits"], np.uint64)
                for shift in range(LENGTH - ANCHOR + 1):
                    own = at[(bits >> np.uint64(shift)) & np.uint64(1) > 0] + shift
                    change[own] += 1  # each start is there once
                    change[own + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            rows, begin = [], 0
            for doc_id, end, other in zip(row["doc_ids"], pack.ends.tolist(), row["others"], strict=True):
                own = gone[begin:end]
                left = pack.data[begin:end][~own].tobytes()
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum())
                rows.append((doc_id, end - begin, int(own.sum()), spans, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore") if with_text else None, other))
                begin = end
            yield _batch(schema, rows)

    return packs.repartition(ranges, "pack").join(hits.repartition(ranges, "pack"), "pack", "left").mapInArrow(cut, spark_schema)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes that each document repeats from earlier ones, and a digest of what is left."""
    left = remove_repeats(table(spark, source_dir, "documents").select("doc_id", "text"), with_text=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
