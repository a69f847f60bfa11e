"""Packing of tokenized documents into sequences of fixed length, by best-fit decreasing.

A document longer than a sequence is first cut into full sequences; what is left of each
document is placed, longest first, into the open sequence with the least room that still
holds it. A segment tree over the possible amounts of room finds that sequence.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pollpulse.llm.common import table, vocabulary_file

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 0
#: The splitting pattern fails on white space of about a million characters. Blank blocks of this
#: size are looked for, so every run of twice the size is noticed.
BLANK = 100_000
#: Pieces packed together; the memory of a task doesn't grow beyond them.
POOL = 200_000


class RoomTree:
    """Open sequences by their remaining room; finds the least sufficient room in O(log length)."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``size``, and that room."""
        at = size + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.count[2 * at])
        room = at - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences."""
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    rooms = RoomTree(length)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = rooms.take(size)
        if found is None:
            found, used = (used, length), used + 1
        sequence[i], offset[i] = found[0], length - found[1]
        if found[1] > size:
            rooms.put(found[0], found[1] - size)
    return sequence, offset, used


def token_encoder(ranks: bytes, tokenizer: bytes | None) -> Callable[[str], list[int]]:
    """The function from a text to its token ids.

    ``ranks`` are the vocabulary's merges for tiktoken, which is fast but knows no special tokens
    and fails on very long white space. Texts with either go through the full ``tokenizer``; if
    there is none, the vocabulary has no special tokens.
    """
    import tiktoken
    from tokenizers import Tokenizer

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    if tokenizer is None:
        return fast.encode_ordinary
    special = [token["content"] for token in json.loads(tokenizer)["added_tokens"]]
    full: list[Tokenizer] = []

    def encode(text: str) -> list[int]:
        blank = len(text) > BLANK and any(text[i:i + BLANK].isspace() for i in range(0, len(text), BLANK))
        if not blank and not any(token in text for token in special):
            return fast.encode_ordinary(text)
        if not full:
            full.append(Tokenizer.from_buffer(tokenizer))
        return full[0].encode(text, add_special_tokens=False).ids

    return encode


def pack_documents(docs: DataFrame, length: int = 1024, tokenizer_dir: str | None = None,
                   vocabulary: str = "byte_bpe_50k.tiktoken", with_ids: bool = True) -> DataFrame:
    """Pieces of the documents (doc_id, text) with their places in sequences of ``length`` tokens.

    Every document ends with the separator, so null and empty texts give one token. Each task
    packs the documents it reads, so nothing is shuffled; sequence ids are unique across tasks.
    Repeated rows are packed as often as they occur. ``with_ids`` adds the token ids.
    """
    ranks = vocabulary_file(vocabulary, tokenizer_dir)
    try:
        tokenizer = vocabulary_file(vocabulary.removesuffix(".tiktoken") + ".json", tokenizer_dir)
    except FileNotFoundError:
        tokenizer = None
    fields = [pa.field("doc_id", pa.int64())] + [pa.field(n, pa.int64()) for n in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    fields += [pa.field("ids", pa.list_(pa.int32()))] * with_ids
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(ranks, tokenizer)
        pieces: list[tuple] = []
        kept, first = 0, TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            nonlocal first, kept
            columns = list(zip(*pieces, strict=True))
            sequence, offset, used = best_fit(np.array(columns[2]), length)
            columns[5:5] = [sequence + first, offset]
            first, kept = first + used, 0
            pieces.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=pa.schema(fields))

        for batch in batches:
            for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                ids = np.array([*encode(text or ""), SEPARATOR], "<u4")
                for start in range(0, len(ids), length):
                    part = ids[start:start + length]
                    pieces.append((doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids), *[part.astype(np.int32)] * with_ids))
                kept += with_ids * len(ids)
                if len(pieces) >= POOL or kept >= 50 * POOL:
                    yield packed()
        if pieces:
            yield packed()

    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * with_ids)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 1024 tokens, with checksums of their ids."""
    return pack_documents(table(spark, source_dir, "documents"), with_ids=False)
