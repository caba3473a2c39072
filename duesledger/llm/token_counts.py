"""Greedy word-piece token counts from one automaton, in time linear in the text.

A vocabulary is a trie. When a word leaves the trie, a plain longest-match
tokenizer takes the longest piece so far and reads the rest again. Here each
trie node knows beforehand how many pieces would be taken at that point and at
which node the reading goes on, so every byte is read once and no piece is built.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for the end of a word, beyond the 256 byte values.
WORD_END = 256
#: Words whose counts are remembered by a task; the memory starts anew beyond that.
REMEMBERED = 300_000

_WORDS = re.compile(r"\w+|[^\w\s]+")


class PieceCounter:
    """Counts the longest-match pieces of a word; ``pieces`` are sequences of bytes, optionally closed by WORD_END.

    A word that no sequence of pieces covers counts as one unknown token.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.step: dict[int, int] = {}  # node * 257 + symbol: next node
        complete = {0: False}
        for piece in pieces:
            node = 0
            for symbol in piece:
                node = self.step.setdefault(node * 257 + symbol, len(complete))
                complete.setdefault(node, False)
            complete[node] = bool(piece)
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.step.items():
            children.setdefault(key // 257, []).append((key % 257, node))
        # By node: where to go on when no child fits (-1: nowhere), and how many pieces that takes off.
        self.fail, self.taken = [-1] * len(complete), [0] * len(complete)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for symbol, node in children.get(parent, ()):
                queue.append(node)
                if complete[node]:
                    self.fail[node], self.taken[node] = 0, 1
                    continue
                at, taken = self.fail[parent], self.taken[parent]
                while at >= 0 and at * 257 + symbol not in self.step:
                    taken += self.taken[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.taken[node] = self.step[at * 257 + symbol], taken

    def count(self, symbols: Iterable[int]) -> int:
        node = count = 0
        for symbol in symbols:
            while (following := self.step.get(node * 257 + symbol)) is None:
                if self.fail[node] < 0:
                    return 1
                count += self.taken[node]
                node = self.fail[node]
            node = following
        while node:
            if self.fail[node] < 0:
                return 1
            count += self.taken[node]
            node = self.fail[node]
        return count


class _Remembered(dict):
    """Token counts by word, computed when first asked for."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.counter.count((*word.encode("utf-8", "replace"), WORD_END))
        return n


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a tokenizer file (JSON) whose vocabulary writes bytes as printable letters and ends words with ``</w>``."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable Latin-1 letters stand for themselves, the other byte values follow from code point 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    pieces = []
    for piece in vocabulary:
        body = piece.removesuffix("</w>")
        if body and all(letter in byte_of for letter in body):
            pieces.append((*(byte_of[letter] for letter in body), *([WORD_END] if body != piece else [])))
    return pieces


def count_tokens(text: Column, pieces: list[tuple[int, ...]]) -> Column:
    """How many tokens ``text`` has (long), lower-cased and cut into words and punctuation first; NULL text has 0."""
    counter = PieceCounter(pieces)

    @F.pandas_udf(T.LongType())
    def tokens(texts: pd.Series) -> pd.Series:
        counts = counter.__dict__.setdefault("_words", _Remembered(counter))
        return texts.map(
            lambda text: sum(map(counts.__getitem__, _WORDS.findall(text.lower()))) if text else 0
        ).astype("int64")

    return tokens(text)
