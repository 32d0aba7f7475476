"""Byte-level BPE encoding and decoding with a bitmap queue of merge ranks.

For each piece of text the queue holds one bucket of linked-list positions per merge rank. A two-level
bitmap marks the buckets in use, so find-first-set gives the next rank at once. Merging changes the
neighbours' ranks; their old entries stay in the queue and are skipped when their turn comes. A piece of
n bytes takes about n log n steps, however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from phototags.llm.shared import string_lists

#: How the vocabulary's authors split a text before merging; merges never cross a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a task remembers, and the longest piece that it remembers.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class RankQueue:
    """Positions by merge rank; ``pop`` gives the smallest position of the lowest rank."""

    def __init__(self) -> None:
        self.top, self.words, self.buckets = 0, {}, {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heapq.heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        word = rank >> 8
        self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
        self.top |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        if not self.top:
            return None
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        position = heapq.heappop(self.buckets[rank])
        if not self.buckets[rank]:
            self.words[word] = bits & bits - 1
            if not self.words[word]:
                self.top &= self.top - 1
        return rank, position


class BytePairs:
    """Encoder and decoder of one vocabulary, given as token ranks (the content of a ``.tiktoken`` file)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        ranks, n = self.ranks, len(piece)
        # ends[i]: where the token that starts at i ends (0: no token starts there); starts[i]: start of the token before it
        ends, starts = list(range(1, n + 1)), list(range(-1, n))
        queue = RankQueue()
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                queue.push(rank, i)
        while entry := queue.pop():
            rank, i = entry
            middle = ends[i]
            if not middle or middle >= n or ranks.get(piece[i : ends[middle]]) != rank:
                continue  # stale: a neighbour was merged meanwhile
            end = ends[i] = ends[middle]
            ends[middle] = 0
            if end < n:
                starts[end] = i
                after = ranks.get(piece[i : ends[end]])
                if after is not None:
                    queue.push(after, i)
            if i:
                before = ranks.get(piece[starts[i] : end])
                if before is not None:
                    queue.push(before, starts[i])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : ends[i]]])
            i = ends[i]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The token ids of a text, without special tokens."""
        known, ids = self.known, []
        for piece in self.split(text):
            got = known.get(piece)
            if got is None:
                got = self.merge(piece.encode())
                if len(piece) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = got
            ids += got
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def from_ranks(content: bytes, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The encoder for a rank file's content; each Python process builds it once."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text, and decode the ids again as a check.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the digests are of the decimal ids joined
    by blanks, and of the decoded bytes. With ``keep_ids`` the ids follow as ``ids array<int>``. Null
    texts count as empty and have no tokens. Repeated rows are encoded each; an empty table gives an
    empty result; other columns are ignored. The rank file (under 2 MB for 50,000 tokens) is read in the
    driver and sent to every task.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = from_ranks(ranks.value)
        for part, texts in string_lists(batches, "text"):
            ids = list(map(pairs.encode, texts))
            columns = {
                "doc_id": part.column(0),
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids_sha256": [hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(pairs.decode(x)).hexdigest() for x in ids],
            }
            yield pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.list_(pa.int32()))} if keep_ids else {}))

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(encode, ENCODED + (", ids array<int>" if keep_ids else ""))
