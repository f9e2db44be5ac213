"""Counts word pieces in linear time, without building them.

A word is cut greedily into the longest pieces of a vocabulary. The obvious way goes back after
every piece. Here a trie of the pieces has failure links: where a word leaves the trie, the
link leads to the state that is reached after cutting off the pieces that are certain by then, and
says how many those are. So each character is read once.
"""

from __future__ import annotations

import json
import re
from functools import cache, lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import ids_and_texts, read_table
from payscope.llm.word_table_bpe import tokenizer_file

WORD = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")  # contractions, letters, single digits, other signs
WORD_END = "</w>"


class PieceCounter:
    """The automaton for one vocabulary. If it marks pieces that end a word with ``</w>``, the last piece must be such a one."""

    def __init__(self, vocabulary: list[str]):
        self.end = [WORD_END] if any(piece.endswith(WORD_END) for piece in vocabulary) else []
        self.next: list[dict] = [{}]
        self.is_piece = [False]
        for piece in vocabulary:
            state = 0
            for sign in self.signs(piece):
                state = self.next[state].setdefault(sign, len(self.next))
                if state == len(self.next):
                    self.next.append({})
                    self.is_piece.append(False)
            self.is_piece[state] = state > 0
        self._link()

    @staticmethod
    def signs(piece: str) -> list[str]:
        """Characters, with the end of a word as one of its own."""
        return [*piece[:-len(WORD_END)], WORD_END] if piece.endswith(WORD_END) else list(piece)

    def _link(self) -> None:
        """Breadth first: a state that is a piece pops itself and goes on at the root. Any other pops what its parent's
        link popped, and follows links from there until its last character fits."""
        self.link: list[int | None] = [None] * len(self.next)
        self.popped = [0] * len(self.next)
        level = [0]
        while level:
            for parent in level:
                for sign, state in self.next[parent].items():
                    if self.is_piece[state]:
                        self.link[state], self.popped[state] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at is not None and sign not in self.next[at]:
                        count += self.popped[at]
                        at = self.link[at]
                    if at is not None:
                        self.link[state], self.popped[state] = self.next[at][sign], count
            level = [s for p in level for s in self.next[p].values()]

    def count(self, word: str) -> int:
        """Number of pieces of a word; 1, for the unknown piece, if it can't be cut."""
        state, count = 0, 0
        for sign in [*word, *self.end]:
            while sign not in self.next[state]:
                if self.link[state] is None:
                    return 1
                count += self.popped[state]
                state = self.link[state]
            state = self.next[state][sign]
        while state:
            if self.link[state] is None:
                return 1
            count += self.popped[state]
            state = self.link[state]
        return count


def unmarked_pieces(tokenizer: str) -> list[str]:
    """The vocabulary's pieces without the marks of word ends."""
    return sorted({piece.removesuffix(WORD_END) for piece in json.loads(tokenizer)["model"]["vocab"]} - {""})


@cache
def _counter(tokenizer: str):
    """Counts words by the vocabulary of a byte-level tokenizer; what frequent words need is remembered.

    Many pieces exist only with or only without the mark of a word's end, so a greedy cut that heeds it can get stuck.
    Pieces count without their marks, and as each single byte is one, every word can be cut.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    signs = {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}
    count = PieceCounter(unmarked_pieces(tokenizer)).count
    return lru_cache(400_000)(lambda word: count("".join(map(signs.__getitem__, word.encode()))))


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each text, lower-cased. NULL and empty texts have 0; repeated rows come back repeated."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        pieces = _counter(shared.value)
        words = [WORD.findall(t.lower()) for t in texts]
        return pd.DataFrame({"n_words": [len(w) for w in words], "n_tokens": [sum(map(pieces, w)) for w in words]}, dtype="int64")

    return ids_and_texts(documents).select("doc_id", count("text").alias("n")).select("doc_id", "n.n_words", "n.n_tokens")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and word pieces every document has, to plan token budgets."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file(name="word_bpe_49k.json"))
