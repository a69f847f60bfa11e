"""Search of texts for licence notices, with their spans and how much of each notice is there.

Fingerprints are triples of neighbouring words. An inverted index holds a winnowed part of those of
each notice: at least one of every few neighbours, the rarest first. Fingerprints that a text and a
notice share pick the places to compare, and an alignment in a narrow band around them counts the
words that match in order. Aligned parts that follow each other in text and notice are joined, so a
notice is found whole where words were added, left out or changed, and in part where it was cut off.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollpulse.llm.common import map_batches, parts, table
from pollpulse.llm.license_texts import LICENSE_TEXTS

WORD = re.compile(r"[^\W_]+")
#: Neighbouring words in a fingerprint.
GRAM = 3
#: Neighbouring fingerprints of long notices of which at least one is indexed.
WINDOW = 4
#: Words that may be added or left out within one alignment of a long notice.
DRIFT = 32
#: Words by which a band is wider than its fingerprints on either side.
MARGIN = 8
#: Notice words that are aligned before the first and after the last fingerprint.
REACH = 32
#: Skipped words, in text or notice, that cost as much as a matching word gains.
SKIPS = 10
#: Matched words that make a find of any coverage.
PARTIAL = 40
#: Alignments that are worked out together.
TOGETHER = 1000


def folded(text: str | None) -> str:
    """Lower case at the same length: only the dotted capital I would grow."""
    return (text or "").replace("\u0130", "I").lower()


def winnow(codes: np.ndarray) -> np.ndarray:
    """Places of the fingerprints to index: the rarest of every window, then the one with the lowest hash."""
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    hashes = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rank = np.empty(len(codes), np.int64)
    rank[np.lexsort((hashes, counts[inverse]))] = np.arange(len(codes))
    window = min(WINDOW, 1 + len(codes) // 12)
    lowest = np.lib.stride_tricks.sliding_window_view(rank, window).argmin(axis=1)
    return np.unique(lowest + np.arange(len(lowest)))


@dataclass
class NoticeIndex:
    """Fingerprints in ascending order, each with a notice and the place in it."""

    notices: dict[str, str]
    numbers: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        split = {name: WORD.findall(folded(text)) for name, text in self.notices.items()}
        split = {name: words for name, words in split.items() if len(words) >= GRAM}
        self.names = list(split)
        numbered = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64) for words in split.values()]
        self.words = np.concatenate([*numbered, np.zeros(1, np.int64)])
        self.sizes = np.array([len(words) for words in numbered], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        codes = [self.codes(words) for words in numbered]
        places = [winnow(own) for own in codes]
        known = np.concatenate([own[place] for own, place in zip(codes, places)] or [np.zeros(0, np.int64)])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.owner = np.repeat(np.arange(len(codes)), [len(place) for place in places])[order]
        self.place = np.concatenate([*places, np.zeros(0, np.int64)])[order].astype(np.int64)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """A number for each triple of neighbouring words."""
        size = len(self.numbers) + 1
        return (words[:-2] * size + words[1:-1]) * size + words[2:]


@dataclass
class Places:
    """Pairs of a stretch of a notice and a band of text places, an array entry for each."""

    notice: np.ndarray
    begin: np.ndarray  #: first word of the notice's stretch
    end: np.ndarray
    shift: np.ndarray  #: text place less notice place at the band's left edge
    width: np.ndarray
    text: np.ndarray


def shared_places(index: NoticeIndex, words: np.ndarray, ends: np.ndarray, needed: np.ndarray) -> Places:
    """Where texts share enough different fingerprints with a notice.

    ``words`` holds the words of all texts, which end at ``ends``. Bands overlap by half, so
    every path that drifts by no more than half a band lies whole in one of them.
    """
    at = np.flatnonzero((words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0))
    text = np.searchsorted(ends, at, "right")
    inside = at + GRAM <= ends[text]
    at, text = at[inside], text[inside]
    codes = index.codes(words)[at]
    low, high = np.searchsorted(index.known, codes), np.searchsorted(index.known, codes, "right")
    n = high - low
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    at, text, notice, place = np.repeat(at, n), np.repeat(text, n), index.owner[entry], index.place[entry]
    drift = np.clip(index.sizes // 4, 1, DRIFT)[notice]
    band = (at - place) // drift
    band, text, notice, place, drift, code = (np.concatenate(two) for two in (
        (band, band - 1), (text, text), (notice, notice), (place, place), (drift, drift), (index.known[entry], index.known[entry])))
    order = np.lexsort((place, band, notice, text))
    band, text, notice, place, drift, code = (x[order] for x in (band, text, notice, place, drift, code))
    new = np.ones(len(band), bool)
    new[1:] = (np.diff(band) != 0) | (np.diff(text) != 0) | (np.diff(notice) != 0) | (np.diff(place) > 2 * REACH)
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(band)] - 1 if len(first) else first
    order = np.lexsort((code, group))
    other = np.ones(len(band), bool)
    other[1:] = (np.diff(code[order]) != 0) | (np.diff(group[order]) != 0)
    different = np.bincount(group[order][other], minlength=len(first))
    enough = different >= np.maximum(1, needed[notice[first]] // 10)
    first, last = first[enough], last[enough]
    sizes = index.sizes[notice[first]]
    return Places(notice[first], np.maximum(place[first] - REACH, 0), np.minimum(place[last] + GRAM + REACH, sizes),
                  band[first] * drift[first] - MARGIN, 2 * drift[first] + 2 * MARGIN, text[first])


def align(index: NoticeIndex, words: np.ndarray, ends: np.ndarray, places: Places, chosen: np.ndarray) -> np.ndarray:
    """Best local alignment of each chosen pair: matching words, first and last text word, first and last notice word.

    A cell holds the score of the best alignment up to it, and in its lower bits where that one
    began. Scores count matching words less a little for each skipped one. Matches near the middle
    of the band count for slightly more, which decides between equal copies side by side.
    """
    start_bits, near_bits = 24, 14
    skip = 1 << (start_bits + near_bits)
    begin, width, shift = places.begin[chosen], places.width[chosen, None], places.shift[chosen, None]
    rows = places.end[chosen] - begin
    notice = index.begins[places.notice[chosen]] + begin
    text_end = ends[places.text[chosen], None]
    text_begin = np.r_[0, ends][places.text[chosen], None]
    across = np.arange(int(width.max()))
    gain = SKIPS * skip + (((across >= MARGIN) & (across < width - MARGIN)).astype(np.int64) << start_bits)
    before = np.zeros((len(chosen), len(across) + 1), np.int64)
    best, best_row, best_column = (np.zeros(len(chosen), np.int64) for _ in range(3))
    for row in range(int(rows.max())):
        at = begin[:, None] + row + shift + across
        open_ = (at >= text_begin) & (at < text_end) & (across < width) & (row < rows)[:, None]
        own = index.words[np.minimum(notice + row, len(index.words) - 1)]
        match = open_ & (words[np.clip(at, 0, len(words) - 1)] == own[:, None])
        value = np.where(match, np.maximum(before[:, :-1], row << 7 | across) + gain, 0)
        value = np.maximum(value, before[:, 1:] - skip) + across * skip
        value = np.maximum.accumulate(value, axis=1) - across * skip
        before[:, :-1] = value
        column = value.argmax(axis=1)
        top = value[np.arange(len(chosen)), column]
        better = top > best
        best[better], best_row[better], best_column[better] = top[better], row, column[better]
    first_row, first_column = (best & (1 << start_bits) - 1) >> 7, best & 127
    text_first = begin + first_row + shift[:, 0] + first_column
    text_last = begin + best_row + shift[:, 0] + best_column
    spanned = text_last - text_first + best_row - first_row + 2
    matches = ((best >> (start_bits + near_bits)) + spanned) // (SKIPS + 2)
    return np.stack([matches, text_first, text_last, begin + first_row, begin + best_row], axis=1)


def join_parts(aligned: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Aligned parts of one notice of ``size`` words in one text, alone and joined to those that they continue.

    Returns matching words, first and last text word. A longer gap than is searched costs more than any part gains.
    """
    aligned = np.unique(aligned, axis=0)
    aligned = aligned[np.argsort(aligned[:, 1], kind="stable")]
    matches, first, last, begin, end = aligned.T
    made = [(int(m), int(a), int(b)) for m, a, b in zip(matches, first, last)]
    total, score, start = matches.copy(), matches.astype(float), first.copy()
    longest = int((last - first).max()) + 1
    low = np.searchsorted(first, first - longest - SKIPS * size)
    for j in range(1, len(aligned)):
        i = slice(int(low[j]), j)
        both = np.maximum(0, np.maximum(last[i] + 1 - first[j], end[i] + 1 - begin[j]))
        gaps = np.maximum(0, first[j] - last[i] - 1) + np.maximum(0, begin[j] - end[i] - 1)
        joined = np.where(both < matches[j], score[i] + matches[j] - both - gaps / SKIPS, 0)
        if len(joined) and joined.max() > max(score[j], score[i][joined.argmax()]):
            k = int(joined.argmax())
            score[j], total[j], start[j] = joined[k], total[i][k] + matches[j] - both[k], start[i][k]
            made.append((int(total[j]), int(start[j]), int(last[j])))
    return made


def without_overlaps(finds: set[tuple]) -> list[tuple]:
    """Finds (matching words, share, name, first, last) in text order; the greatest of those that overlap stays."""
    kept: list[tuple] = []
    for find in sorted(finds, reverse=True):
        i = bisect_left(kept, find[3], key=lambda k: k[4])
        if i == len(kept) or kept[i][3] > find[4]:
            kept.insert(i, find)
    return kept


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = 0.8, partial: int = PARTIAL) -> DataFrame:
    """Notices in every row's whole text (doc_id, text), in ``found``.

    Each has its name, its begin and end in code points, and the share of its words matched in
    order. That share is at least ``coverage``, or at least ``partial`` words match. Of overlapping
    finds the one with more words stays, then the one with the higher share. Null and empty texts
    have none. Repeated rows are searched each by itself, and an empty table gives an empty one.
    Notices of fewer than three words are never found.
    """
    index = NoticeIndex(LICENSE_TEXTS if notices is None else notices)
    needed = np.minimum(coverage * index.sizes, partial)

    def searched(columns: dict[str, list]) -> dict[str, list]:
        found = [own for part in parts(columns["text"]) for own in search(columns["text"][part])]
        return {"doc_id": columns["doc_id"], "found": found}

    def search(texts: list[str | None]) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in texts]
        split = [WORD.findall(folded(text)) for text in texts]
        ends = np.cumsum([len(own) for own in split])
        words = np.fromiter(map(index.numbers.get, itertools.chain.from_iterable(split), itertools.repeat(0)), np.int64, int(ends[-1]))
        del split
        if len(words) < GRAM:
            return found
        places = shared_places(index, words, ends, needed)
        order = np.argsort(places.end - places.begin, kind="stable")
        if not len(order):
            return found
        aligned = np.empty((len(order), 5), np.int64)
        for at in range(0, len(order), TOGETHER):
            chosen = order[at:at + TOGETHER]
            aligned[chosen] = align(index, words, ends, places, chosen)
        finds: dict[int, set] = {}
        edges = np.flatnonzero(np.r_[True, (np.diff(places.text) != 0) | (np.diff(places.notice) != 0), True])
        for a, b in itertools.pairwise(edges.tolist()):
            i, k = int(places.text[a]), int(places.notice[a])
            for matches, first, last in join_parts(aligned[a:b], int(index.sizes[k])):
                if matches >= needed[k]:
                    finds.setdefault(i, set()).add((matches, matches / int(index.sizes[k]), index.names[k], first, last))
        for i, own in finds.items():
            begin = int(ends[i - 1]) if i else 0
            spans = [m.span() for m in WORD.finditer(folded(texts[i]))]
            found[i] = [{"name": name, "begin": spans[first - begin][0], "end": spans[last - begin][1], "coverage": share}
                        for _, share, name, first, last in without_overlaps(own)]
        return found

    return map_batches(docs.select("doc_id", "text"), searched,
                       "doc_id long, found array<struct<name: string, begin: int, end: int, coverage: double>>")


def document_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document, with the total number of characters they cover."""
    found = find_notices(table(spark, source_dir, "documents"))
    size = F.aggregate("found", F.lit(0), lambda total, x: total + x["end"] - x["begin"])
    return found.select("doc_id", F.size("found").alias("n_notices"), size.alias("n_chars"), "found")
