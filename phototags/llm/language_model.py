"""Documents scored by a language model of runs of up to three words, trained on the documents themselves.

The counts of all runs are dealt over shards by a hash of the whole run, so neither a frequent word nor a frequent
pair fills a shard, and no machine holds the model. A shard keeps its runs in a trie: contexts, pointers to their
successors, and the successors' numbers and quantised probabilities. The contexts and pointers are monotone, so
Elias-Fano coding keeps them in a few bits each. Documents travel in blocks: a block asks each shard once for
the different runs it holds, and combines the answers into probabilities.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.llm.shared import SPACES, stored, word_lists

#: Tokens in a block of documents and, on average, in a shard of the model; fewest shards.
BLOCK, SHARD, LEAST_SHARDS = 600_000, 2_000_000, 64
#: A context seen n times is taken to have n ** VARIETY different successors; so much weight goes to shorter contexts.
VARIETY = 0.75
#: What stands before a text and after it. White space can't be a word.
START, END = b" ", b"\n"
TOKEN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if chr(b) in SPACES else b for b in range(256))
#: Bits of a run's key that name its context and its last word. Among 4 million runs, 1 unseen one in 16,000 passes for a seen one.
CONTEXT_BITS, LAST_BITS = 22, 14
#: The counts that a quantised probability can stand for: each is a tenth more than the one before it, or one more.
LEVELS = np.unique(np.round(1.1 ** np.arange(290)))[:255]
BLOCKS = "block long, rows array<long>, doc_ids array<long>, trained array<boolean>, sizes array<int>, words binary, tokens binary"
REQUESTS = "shard int, block long, words binary, word_counts binary, runs binary, run_counts binary"
ANSWERS = "block long, shard int, vocabulary long, word_counts binary, levels binary"
PARTS = "row long, doc_id long, trained boolean, n_tokens long, n_known long, base double, score double"


def pack_numbers(values: np.ndarray, width: int) -> bytes:
    """Whole numbers in ``width`` bytes each; all first bytes come first, which compresses well."""
    return np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return wide.view("<u8").ravel()


def successor(value_at: Callable[[np.ndarray], np.ndarray], targets: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each target, the first place from ``low`` to before ``high`` whose value isn't less; ``high`` if there is none."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        less = value_at(middle) < targets[active]
        low[active[less]] = middle[less] + 1
        high[active[~less]] = middle[~less]
        active = active[low[active] < high[active]]
    return low


class EliasFano:
    """A sorted list of whole numbers below a limit: the low bits as they are, the high bits as steps in a bit string."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        n = len(values)
        self.low_bits = max(0, (limit // max(1, n)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(self.low_bits)) & 1
        packed = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() + bytes(8)
        self.low = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
        steps = np.zeros(-(-(n + (limit >> self.low_bits) + 2) // 64) * 64, np.uint8)
        steps[(values >> self.low_bits) + np.arange(n)] = 1
        self.steps = np.packbits(steps, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self.steps), dtype=np.int64)
        self.before = {1: np.concatenate([[0], ones[:-1]])}
        self.before[0] = 64 * np.arange(len(ones)) - self.before[1]

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The place of the ``k``-th 0 or 1 among the steps, counted from 0."""
        word = np.searchsorted(self.before[bit], k, "right") - 1
        steps, rest, place = self.steps[word] if bit else ~self.steps[word], k - self.before[bit][word], word * 64
        for width in (32, 16, 8, 4, 2, 1):
            within = np.bitwise_count(steps & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = rest >= within
            rest -= within * beyond
            steps = steps >> (beyond * width).astype(np.uint64)
            place = place + beyond * width
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        place = i * self.low_bits
        return ((self.low[place >> 3] >> (place & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self._select(i, 1) - i) << self.low_bits) | self._low(i)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high, low = values >> self.low_bits, values & ((1 << self.low_bits) - 1)
        end = self._select(high, 0) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        place = successor(self._low, low, start, end)
        found = place < end
        found[found] = self._low(place[found]) == low[found]
        return np.where(found, place, -1)


class RunTrie:
    """How often runs of words occur: contexts, a pointer from each to its successors, and their quantised probabilities."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        keys = keys[order]
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        totals = np.add.reduceat(counts[order], firsts) if len(keys) else counts
        keys = keys[firsts]
        self.levels = level_of(totals)
        self.last = (keys & ((1 << LAST_BITS) - 1)).astype(np.uint16)
        contexts = keys >> LAST_BITS
        starts = np.flatnonzero(np.diff(contexts, prepend=-1))
        self.contexts = EliasFano(contexts[starts], 1 << CONTEXT_BITS)
        self.pointers = EliasFano(np.append(starts, len(keys)), len(keys) + 1)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Each run's level, or 0 for a run that never occurs: its context first, then the last word among the context's successors."""
        found = np.zeros(len(keys), np.uint8)
        context = self.contexts.find(keys >> LAST_BITS)
        known = np.flatnonzero(context >= 0)
        last, context = keys[known] & ((1 << LAST_BITS) - 1), context[known]
        end = self.pointers[context + 1]
        place = successor(lambda i: self.last[i], last, self.pointers[context], end)
        inside = place < end
        inside[inside] = self.last[place[inside]] == last[inside]
        found[known[inside]] = self.levels[place[inside]]
        return found


def level_of(counts: np.ndarray) -> np.ndarray:
    """The number, from 1, of the level nearest to each count; 0 for none."""
    return np.where(counts > 0, np.searchsorted((LEVELS[1:] + LEVELS[:-1]) / 2, counts) + 1, 0).astype(np.uint8)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into their block's own sorted list of word hashes. Long texts go in stretches that repeat two words."""
    first = TaskContext.get().partitionId() << 33
    block, row = first, first
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    parts: list[tuple[int, int | None, bool, np.ndarray]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        names = np.array([xxhash.xxh64_intdigest(word) for word in number], np.uint64)
        words, rank = np.unique(names, return_inverse=True)
        rows, doc_ids, trained, ids = zip(*parts, strict=True)
        tokens = rank[np.concatenate(ids)]
        columns = [[block], [rows], [doc_ids], [trained], [[len(i) - 2 for i in ids]], [words.tobytes()], [pack_numbers(tokens, 3)]]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["block", "rows", "doc_ids", "trained", "sizes", "words", "tokens"])

    def texts() -> Iterator[tuple[int | None, bool, bytes]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256).to_pydict()
                yield from zip(part["doc_id"], part["trained"], part["text"], strict=True)

    def stretches(text: bytes) -> Iterator[list[bytes]]:
        held = [START, START]
        for words in word_lists(text.translate(TOKEN_BYTES)):
            if len(held) > 2:
                yield held
            held = held[-2:] + words
        yield [*held, END]

    for doc_id, trained, text in texts():
        for words in stretches(text or b""):
            parts.append((row, doc_id, trained, np.fromiter(map(number.__getitem__, words), np.int64, len(words))))
            size += len(words)
            if size >= BLOCK:
                yield flush()
                block, size, parts = block + 1, 0, []
                number = defaultdict(count().__next__)
        row += 1
    if parts:
        yield flush()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


class Block:
    """The tokens of a block and the different runs of two and three words in it, sorted by shard and key."""

    def __init__(self, block: dict, shards: int) -> None:
        self.words = np.frombuffer(block["words"], np.uint64)
        self.tokens = unpack_numbers(block["tokens"], 3).astype(np.int64)
        self.sizes = np.array(block["sizes"], np.int64)
        self.part = np.repeat(np.arange(len(self.sizes)), self.sizes)
        #: Places of the tokens to be scored; two that stand before them lead each part.
        self.scored = np.arange(len(self.part)) + 2 * (self.part + 1)
        n = len(self.words)
        pairs = self.tokens[:-1] * n + self.tokens[1:]
        self.pairs, place = np.unique(pairs, return_inverse=True)
        self.pair, self.context = place[self.scored - 1], place[self.scored - 2]
        triples, self.triple = np.unique(pairs[self.scored - 2] * n + self.tokens[self.scored], return_inverse=True)
        names = _mixed(self.words)
        first, second, third = triples // (n * n), triples // n % n, triples % n
        contexts = np.concatenate([names[self.pairs // n], _mixed(names[first] + self.words[second])])
        last = names[np.concatenate([self.pairs % n, third])]
        keys = (contexts >> np.uint64(64 - CONTEXT_BITS) << np.uint64(LAST_BITS)) | (last >> np.uint64(64 - LAST_BITS))
        shard = (_mixed(contexts + last * np.uint64(3)) >> np.uint64(40)) % np.uint64(shards)
        self.order = np.argsort((shard << np.uint64(CONTEXT_BITS + LAST_BITS)) | keys)
        self.keys, self.shard = keys[self.order], shard[self.order]
        self.word_order = np.argsort(self.words % np.uint64(shards), kind="stable")


def _requests(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, shards)
            trained = np.repeat(np.array(row["trained"], bool), block.sizes)
            counts = np.concatenate([np.bincount(block.pair, trained, len(block.pairs)), np.bincount(block.triple, trained)])[block.order]
            word_counts = np.bincount(block.tokens[block.scored], trained, len(block.words))
            start, leads = _place(block.words, START), np.cumsum(block.sizes + 2) - block.sizes - 2
            if start >= 0:
                word_counts[start] = np.sum((block.tokens[leads] == start) & (block.tokens[leads + 1] == start) & np.array(row["trained"], bool))
            bounds = np.searchsorted(block.shard, np.arange(shards + 1))
            words = block.words[block.word_order]
            word_bounds = np.searchsorted(words % np.uint64(shards), np.arange(shards + 1))
            word_counts = word_counts[block.word_order]
            rows = [
                (s, row["block"], words[v:w].tobytes(), pack_numbers(word_counts[v:w], 4), pack_numbers(np.diff(block.keys[a:b], prepend=np.uint64(0)), 5), pack_numbers(counts[a:b], 3))
                for s, (v, w, a, b) in enumerate(zip(word_bounds, word_bounds[1:], bounds, bounds[1:], strict=False))
            ]
            yield _batch(rows, [pa.int32(), pa.int64(), *[pa.binary()] * 4], ["shard", "block", "words", "word_counts", "runs", "run_counts"])

    return ask


def _place(words: np.ndarray, word: bytes) -> int:
    """A word's number in a block, or -1."""
    name = np.uint64(xxhash.xxh64_intdigest(word))
    place = int(np.searchsorted(words, name))
    return place if place < len(words) and words[place] == name else -1


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def _answer(asked: pa.Table) -> pa.Table:
    """Build one shard's part of the model from what all blocks have counted, and look up what they ask for."""
    parts = asked.to_pydict()
    words = np.frombuffer(b"".join(parts["words"]), np.uint64)
    counts = np.concatenate([unpack_numbers(data, 4) for data in parts["word_counts"]])
    known, place = np.unique(words, return_inverse=True)
    totals = np.bincount(place, counts, len(known)).astype(np.int64)
    vocabulary = int((totals > 0).sum() - (totals[known == np.uint64(xxhash.xxh64_intdigest(START))] > 0).sum())
    runs = [np.cumsum(unpack_numbers(data, 5).astype(np.int64)) for data in parts["runs"]]
    counts = np.concatenate([unpack_numbers(data, 3).astype(np.int64) for data in parts["run_counts"]])
    trie = RunTrie(np.concatenate(runs)[counts > 0], counts[counts > 0])
    ends = np.cumsum([len(data) // 8 for data in parts["words"]])
    rows = [
        (block, shard, vocabulary, pack_numbers(totals[found], 8), trie.look_up(keys).tobytes())
        for block, shard, found, keys in zip(parts["block"], parts["shard"], np.split(place, ends[:-1]), runs, strict=True)
    ]
    return pa.Table.from_batches([_batch(rows, [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()], ["block", "shard", "vocabulary", "word_counts", "levels"])])


def smoothed(run: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The last word's probability after a context, from two counts and its probability after the context without its first word."""
    weight = np.maximum(context, 1) ** VARIETY
    return (run + weight * shorter) / (context + weight)


def _scores(shards: int, total: int, vocabulary: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    counts_of = np.concatenate([[0], LEVELS])

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        block = Block(row, shards)
        found = answers.sort_by("shard").to_pydict()
        word_counts, runs = np.zeros(len(block.words)), np.zeros(len(block.order))
        word_counts[block.word_order] = np.concatenate([unpack_numbers(data, 8) for data in found["word_counts"]])
        runs[block.order] = counts_of[np.frombuffer(b"".join(found["levels"]), np.uint8)]
        pairs, triples = runs[: len(block.pairs)], runs[len(block.pairs) :]
        start = _place(block.words, START)
        rounded = counts_of[level_of(word_counts)]
        if start >= 0:
            pairs[np.searchsorted(block.pairs, start * len(block.words) + start)] = rounded[start]
        seen = word_counts[block.tokens[block.scored]]
        two = smoothed(pairs[block.pair], rounded[block.tokens[block.scored - 1]], (seen + 1) / (total + vocabulary + 1))
        three = smoothed(triples[block.triple], pairs[block.context], two)
        n = len(block.sizes)
        sums = [np.bincount(block.part, values, n) for values in (seen > 0, np.log10(seen + 1), np.log10(three))]
        columns = [row["rows"], row["doc_ids"], row["trained"], block.sizes, sums[0].astype(np.int64), sums[1], sums[2]]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        names = ["row", "doc_id", "trained", "n_tokens", "n_known", "base", "score"]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return score


def score_texts(docs: DataFrame, trained: Column) -> DataFrame:
    """The log10 probability of every whole text under a model of the documents for which ``trained`` holds.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words, without regard to
    A-Z or a-z, and an end. ``base_score`` takes each token alone, with one added to every count; ``score`` reads
    it after up to two tokens. A null or empty text is an end alone. A null ``trained`` counts as false. Repeated rows
    are counted and scored each; long texts are read in stretches; an empty table gives an empty result; other
    columns are ignored. Blocks and answers are kept in the shared checkpoint folder.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col("text").cast("binary").alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS), "blocks")
    sizes = blocks.select(F.explode(F.arrays_zip("trained", "sizes")).alias("part")).agg(
        F.coalesce(F.sum("part.sizes"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("part.trained"), F.col("part.sizes"))), F.lit(0)))
    tokens, total = sizes.first()
    shards = max(LEAST_SHARDS, tokens // SHARD)
    answers = stored(blocks.mapInArrow(_requests(shards), REQUESTS).groupBy("shard").applyInArrow(_answer, ANSWERS), "answers")
    vocabulary = answers.select("shard", "vocabulary").distinct().agg(F.coalesce(F.sum("vocabulary"), F.lit(0))).first()[0]
    parts = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scores(shards, total, vocabulary), PARTS)
    return parts.groupBy("row", "doc_id", "trained").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")]).select(
        "doc_id", "trained", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + vocabulary + 1)))).alias("base_score"), "score")
