"""Token counts by greedy longest match, from an automaton that never builds the pieces.

The vocabulary is a trie over bytes. Where a word can't go on from a node, the node's failure
link leads to the node of what remains after the longest matches so far, and a stored number
says how many pieces those were. Each byte of a word is thus looked at once.
"""

from __future__ import annotations

import base64
import re
from collections import deque

from pyspark.sql import DataFrame, SparkSession

from pollpulse.llm.common import map_batches, table, vocabulary_file

#: Words keep one leading space, as the vocabulary's pieces do; other white space is a word of its own.
PIECES = re.compile(r" ?[^\x20\x09-\x0D]+|[\x20\x09-\x0D]")
#: Words whose counts a task remembers.
REMEMBERED = 400_000


class LongestMatch:
    """Counts the pieces of greedy longest-match tokenization in time linear in the text.

    Bytes that start no piece of the vocabulary count as one piece each.
    """

    def __init__(self, vocabulary: list[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        nodes, whole = 1, {0}
        pieces = {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node * 256 + byte
                if key not in self.child:
                    self.child[key], nodes = nodes, nodes + 1
                node = self.child[key]
            whole.add(node)
        self.link, self.popped = [0] * nodes, [0] * nodes
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.child.items():
            below.setdefault(key >> 8, []).append((key & 255, node))
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in below.get(parent, ()):
                if node in whole:
                    self.popped[node] = 1  # the piece itself; nothing remains
                else:
                    at, popped = self.link[parent], self.popped[parent]
                    while at * 256 + byte not in self.child:
                        at, popped = self.link[at], popped + self.popped[at]
                    self.link[node], self.popped[node] = self.child[at * 256 + byte], popped
                waiting.append(node)

    def count(self, word: bytes) -> int:
        child, link, popped, at, found = self.child, self.link, self.popped, 0, 0
        for byte in word:
            while (down := child.get(at * 256 + byte)) is None:
                found += popped[at]
                at = link[at]
            at = down
        while at:
            found += popped[at]
            at = link[at]
        return found


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None,
                 vocabulary: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_bytes and n_tokens of the whole text.

    Null and empty texts count as zero; repeated rows are counted each.
    """
    content = vocabulary_file(vocabulary, tokenizer_dir)
    state: list = []

    def counted(columns: dict[str, list]) -> dict[str, list]:
        if not state:
            state.append(LongestMatch([base64.b64decode(line.split()[0]) for line in content.splitlines()]))
        automaton = state[0]

        class Counts(dict):
            def __missing__(self, word: str) -> int:
                if len(self) >= REMEMBERED:
                    self.clear()
                self[word] = found = automaton.count(word.encode())
                return found

        if len(state) == 1:
            state.append(Counts())
        texts = [text or "" for text in columns["text"]]
        return {"doc_id": columns["doc_id"], "n_bytes": [len(text.encode()) for text in texts],
                "n_tokens": [sum(map(state[1].__getitem__, PIECES.findall(text))) for text in texts]}

    return map_batches(docs.select("doc_id", "text"), counted, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and greedy tokens of every document of the corpus."""
    return count_tokens(table(spark, source_dir, "documents"))
