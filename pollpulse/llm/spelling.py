"""Groups of spelling variants: frequent words, and rarer words that are one edit away from them.

Two words that differ by one inserted, deleted or replaced letter agree in their first or in their
last half. So words are placed in blocks by length and half, each block with the words that are one
letter longer. Products of the letter counts of a block's words (a Gram matrix) give the squared
distances of all their pairs at once. One edit changes these by two at most; the few pairs that are
left are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollpulse.llm.common import stored

#: Runs of the letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")
#: Different words that a task counts before it passes them on.
COUNTED = 200_000
#: Letters of the words that a task compares at once with each other, about; larger blocks are cut.
BLOCK_LETTERS = 20_000
#: Pairs that are compared letter by letter at once.
PAIRS = 100_000
#: Letters share so many columns of the letter counts.
COLUMNS = 32


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Words (word, n) of the column ``text``: runs of letters with A-Z in lower case.

    Only words with ``min_letters`` letters that occur ``min_count`` times in all texts are kept.
    Null texts have no words; repeated rows count each time.
    """
    def flushed(seen: Counter) -> pa.RecordBatch:
        found = [(word, n) for key, n in seen.items() if len(word := key.decode()) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())],
                                          names=["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(LETTERS.findall((text.as_py() or "").encode().lower()))
                if len(seen) > COUNTED:
                    yield flushed(seen)
                    seen.clear()
        yield flushed(seen)

    return (docs.select("text").mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def place_words(words: DataFrame) -> DataFrame:
    """A row of ``words`` (word, n) for each block that it is compared in.

    Adds ``base``, the length of the block's shorter words; ``ends``, whether the block's words agree
    in their last half; ``block``; and ``part``. Blocks with many letters are cut into parts, and each
    two parts, whose numbers ``low`` and ``high`` hold, are compared in a block of their own.
    """
    size, half = F.length("word"), F.floor(F.col("base") / 2).cast("int")
    keyed = (words.select("word", "n", F.explode(F.array(size, size - 1)).alias("base"))
             .select("word", "n", "base", F.explode(F.array(F.lit(False), F.lit(True))).alias("ends"))
             .withColumn("piece", F.when(F.col("ends"), F.expr("right(word, base - floor(base / 2))")).otherwise(F.substring("word", F.lit(1), half))))
    key = ["base", "ends", "piece"]
    # a block without a word of its own length has no pairs
    blocks = (keyed.groupBy(*key).agg(F.count("*").alias("members"), F.min(F.length("word")).alias("least"))
              .filter((F.col("members") > 1) & (F.col("least") == F.col("base")))
              .select(*key, F.ceil(F.col("members") * F.col("base") / BLOCK_LETTERS).cast("int").alias("parts")))
    parted = keyed.join(blocks, key).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    return (parted.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .select(F.xxhash64(*key, "low", "high").alias("block"), "base", "ends", "part", (F.col("low") < F.col("high")).alias("mixed"), "word", "n"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """Code points of each word, filled up with zeros to ``width``."""
    joined = "".join(word.ljust(width, "\0") for word in words)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def one_edit(a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether different words (rows of code points) are one edit apart; ``longer``: b has one letter more.

    The letters before and after the edit agree: the common start and the common end reach each other.
    """
    width = a.shape[1] - 1
    same = np.pad(a[:, :width] == b[:, :width], ((0, 0), (0, 1)))
    start = same.argmin(axis=1)
    shifted = np.where(longer[:, None], b[:, 1:], b[:, :width])
    end = np.pad(a[:, :width][:, ::-1] == shifted[:, ::-1], ((0, 0), (0, 1))).argmin(axis=1)
    return start + end >= np.where(longer, width, width - 1)


def near_words(words: list[str], base: int, ends: bool, part: np.ndarray, mixed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers of a block's words that are one edit apart, each pair once.

    Pairs of two longer words belong to another block, and so do, of a block by last halves, the
    pairs that agree in their first half too.
    """
    points = _letters(words, base + 1)
    longer = points[:, base] > 0
    cells = np.arange(len(words))[:, None] * (COLUMNS + 1) + np.where(points > 0, points % COLUMNS, COLUMNS)
    counts = np.bincount(cells.ravel(), minlength=len(words) * (COLUMNS + 1)).reshape(len(words), -1)[:, :COLUMNS].astype(np.float32)
    squares = (counts ** 2).sum(axis=1)
    shorter = np.flatnonzero(~longer)
    distance = squares[shorter, None] + squares - 2 * (counts[shorter] @ counts.T)
    a, b = np.nonzero(distance <= 2)
    a = shorter[a]
    wanted = (a < b) | longer[b]
    if mixed:
        wanted &= part[a] != part[b]
    a, b = a[wanted], b[wanted]
    kept = []
    for at in range(0, len(a), PAIRS):
        own, other = points[a[at:at + PAIRS]], points[b[at:at + PAIRS]]
        near = one_edit(own, other, longer[b[at:at + PAIRS]])
        if ends:
            near &= (own[:, :base // 2] != other[:, :base // 2]).any(axis=1)
        kept.append(near)
    near = np.concatenate(kept) if kept else np.zeros(0, bool)
    return a[near], b[near]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by block, the number of near words of each word and the most frequent of them."""
    def compared(block: pa.Table) -> pa.RecordBatch | None:
        words, n = block["word"].to_pylist(), block["n"].to_numpy()
        a, b = near_words(words, block["base"][0].as_py(), block["ends"][0].as_py(), block["part"].to_numpy(), block["mixed"][0].as_py())
        if not len(a):
            return None
        order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, np.r_[a, b], rank[np.r_[b, a]])
        found = np.bincount(np.r_[a, b], minlength=len(words))
        used = np.flatnonzero(found)
        form = order[best[used]]
        return pa.RecordBatch.from_arrays([pa.array([words[i] for i in used]), pa.array(found[used]), pa.array(n[form]),
                                           pa.array([words[i] for i in form])], names=["word", "n_near", "form_n", "form"])

    rest: pa.Table | None = None  # the last block, which may go on in the next batch
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        blocks = rows["block"].to_numpy()
        begins = np.r_[0, np.flatnonzero(blocks[1:] != blocks[:-1]) + 1].tolist() if len(blocks) else [0]
        for begin, end in zip(begins, begins[1:]):
            if end - begin > 1 and (made := compared(rows.slice(begin, end - begin))):
                yield made
        rest = rows.slice(begins[-1]).combine_chunks()
    if rest and rest.num_rows > 1 and (made := compared(rest)):
        yield made


def _follow(forms: DataFrame) -> DataFrame:
    """The last word (word, root) that the forms of each word lead to; ``forms`` has (word, form).

    Each round doubles the number of steps taken. A form is at least twice as frequent as its word,
    so there are no circles, and few rounds.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Each word of the column ``text`` (see ``count_words``) with the word it is a variant of.

    ``n_near`` words are one edit away. ``form`` is the most frequent of them (of equals the first in
    code point order), if it is at least twice as frequent as the word, and ``form_n`` its frequency;
    ``root`` is the word at the end of the forms, the word itself if it has none.
    """
    words = stored(count_words(docs, min_letters, min_count))
    near = (place_words(words).repartition("block").sortWithinPartitions("block")
            .mapInArrow(_compare_blocks, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    joined = words.join(near, "word", "left")
    frequent = -F.col("best.less") >= 2 * F.col("n")
    linked = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    return (linked.join(_follow(linked.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
