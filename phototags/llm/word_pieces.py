"""Token counts by greedy longest match, in one pass over the bytes of a word.

The vocabulary is a trie. When no branch fits the next byte, the automaton must give out the longest
tokens of what it has read and go on inside the rest. Both the number of those tokens and the state
for the rest depend on the state alone, so they are computed beforehand for every state.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phototags.llm import byte_bpe
from phototags.llm.shared import SPACES, string_lists

#: Word lengths that a task remembers, and the longest word that it remembers.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
SEPARATORS = str.maketrans(dict.fromkeys(SPACES, " "))


class PieceCounter:
    """Counts the pieces of a word that starts with ``start`` and goes on to its end.

    ``next[state]`` maps a byte to the following state; ``fail[state]`` and ``popped[state]`` say where
    to go on, and how many tokens are done, when no branch fits (-1: the bytes read can't be cut into
    tokens).
    """

    def __init__(self, tokens: list[bytes]) -> None:
        self.next: list[dict[int, int]] = [{}]
        is_token = [False]
        for token in tokens:
            state = 0
            for byte in token:
                state = self.next[state].setdefault(byte, len(self.next))
                if state == len(self.next):
                    self.next.append({})
                    is_token.append(False)
            is_token[state] = bool(token)
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        todo = deque([0])
        while todo:
            parent = todo.popleft()
            for byte, state in self.next[parent].items():
                todo.append(state)
                if is_token[state]:  # the whole of it is the longest match
                    self.fail[state], self.popped[state] = 0, 1
                    continue
                back, done = self.fail[parent], self.popped[parent]
                while back >= 0 and byte not in self.next[back]:
                    done += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[state], self.popped[state] = self.next[back][byte], done

    def count(self, word: bytes) -> int:
        """The number of greedy longest-match tokens; a word that they can't cover whole counts as one."""
        following, fail, popped = self.next, self.fail, self.popped
        state = done = 0
        for byte in word:
            while byte not in following[state]:
                done += popped[state]
                state = fail[state]
                if state < 0:
                    return 1
            state = following[state][byte]
        while state:
            done += popped[state]
            state = fail[state]
            if state < 0:
                return 1
        return done


@lru_cache(maxsize=2)
def from_ranks(content: bytes) -> PieceCounter:
    return PieceCounter(list(byte_bpe.from_ranks(content).ranks))


def count_tokens(spark: SparkSession, docs: DataFrame, rank_file: str) -> DataFrame:
    """Words and greedy tokens of every whole text: ``doc_id, n_words, n_tokens``.

    A word is a run without white space, matched with one blank in front, as the vocabulary marks the
    start of words. Null and empty texts have no words. Repeated rows are counted each; an empty table
    gives an empty result; other columns are ignored.
    """
    ranks = spark.sparkContext.broadcast(byte_bpe.read_ranks(rank_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = from_ranks(ranks.value)
        known: dict[str, int] = {}

        def tokens(words: list[str]) -> int:
            try:
                return sum(map(known.__getitem__, words))
            except KeyError:
                total = 0
                for word in words:
                    n = known.get(word)
                    if n is None:
                        n = counter.count(b" " + word.encode())
                        if len(word) <= LONGEST_REMEMBERED:
                            if len(known) >= REMEMBERED:
                                known.clear()
                            known[word] = n
                    total += n
                return total

        for part, texts in string_lists(batches, "text"):
            words = [[word for word in text.translate(SEPARATORS).split(" ") if word] for text in texts]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0),
                "n_words": pa.array(map(len, words), pa.int64()),
                "n_tokens": pa.array(map(tokens, words), pa.int64()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
