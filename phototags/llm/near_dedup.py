"""Near duplicates by MinHash bands, odd sketches and a check on the full shingle sets.

Documents with equal sets are merged first. A band's key brings likely pairs together; there, the XOR of
two odd sketches estimates their similarity, and only pairs that may reach the threshold go on. Their
whole texts are then compared. Where many documents are almost alike enough, small sketches can't tell
which pairs to compare, so those documents get large ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phototags.llm.components import components
from phototags.llm.shared import SPACES, durable, salt_of

WORDS_IN_SHINGLE = 5
#: Bands of MinHash values: two documents of similarity 0.75 miss each other in all with a probability of 5 in a million.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: How far a sketched similarity may be off: at the threshold, about one pair in 5,000 is off by more.
SLACK = 0.16
#: Samples and bits of the large sketches, and four standard deviations of what they tell.
FINE_SAMPLES, FINE_BITS, FINE_SLACK = 2048, 4096, 0.05
#: Text bytes hashed at a time (more if one document is longer).
CHUNK = 1 << 19
#: Runs of rows with one band key up to this length are compared together with all others.
SHORT_RUN = 32
#: About the most rows compared at a time. A key with more is cut into blocks, every two of which make a run.
LONGEST_RUN = 4096
SALTS = 64
#: How many of all sets share a row or column of the grid on which pairs are compared.
SETS_PER_CELL = 1000
#: Values of the hash by which texts are sieved before a join: the most rows that are broadcast for it.
SLOTS = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[ord(c) for c in SPACES]] = False
_PLACE = _random.integers(1, 1 << 63, WORDS_IN_SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _random.integers(1, 1 << 31, FINE_SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, FINE_SAMPLES, dtype=np.uint32)
_BAND = _random.integers(1, 1 << 63, FINE_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        powers.append(factors.cumprod(dtype=np.uint64))
    return powers[0], powers[1]


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles of five lower-cased words, as sorted 64-bit hashes.

    A text of fewer words is one shingle; one without words gives an empty set. All texts are hashed in
    a few passes over their bytes: a word's hash is a difference of running sums.
    """
    sets: list[np.ndarray] = []
    part: list[bytes] = []
    size = 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= CHUNK:
            sets += _sets_of_chunk(part)
            part, size = [], 0
    return sets + _sets_of_chunk(part)


def _sets_of_chunk(texts: list[bytes]) -> list[np.ndarray]:
    raw = np.frombuffer(b" ".join([*texts, b""]), np.uint8)  # one blank after each text
    if not len(raw):
        return []
    is_word = _IS_WORD[raw]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], is_word, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), (_BYTE[raw] * power[: len(raw)]).cumsum(dtype=np.uint64)])
    words = _mix((sums[ends] - sums[starts]) * inverse[starts])
    shingles = np.zeros(max(0, len(words) - WORDS_IN_SHINGLE + 1), np.uint64)
    for k, factor in enumerate(_PLACE):
        shingles += words[k : k + len(shingles)] * factor
    shingles = _mix(shingles)
    upto = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    sets, first = [], 0
    for last in upto.tolist():
        if last - first >= WORDS_IN_SHINGLE:
            sets.append(np.unique(shingles[first : last - WORDS_IN_SHINGLE + 1]))
        else:
            few = words[first:last]
            sets.append(_mix(np.array([(few * _PLACE[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))])) if len(few) else few)
        first = last
    return sets


def minhashes(shingles: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The set's least value under each of the hash functions."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(samples, 0xFFFFFFFF, np.uint32)
    step = (1 << 18) // samples
    for start in range(0, len(values), step):
        np.minimum(least, (values[start : start + step, None] * _FACTOR[:samples] + _SHIFT[:samples]).min(axis=0), out=least)
    return least


def odd_sketches(samples: np.ndarray, n_bits: int = SKETCH_BITS) -> np.ndarray:
    """For each row of MinHash values, a bitmap that tells which bits an odd number of them hashed to."""
    factor = _BAND[: samples.shape[1]]
    bits = _mix(samples.astype(np.uint64) * factor + factor[::-1]) % np.uint64(n_bits)
    rows = np.arange(len(samples))[:, None] * n_bits
    odd = np.bincount((rows + bits.astype(np.int64)).ravel(), minlength=len(samples) * n_bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(-1, n_bits), axis=1)


def most_differing_bits(similarity: float, samples: int = SAMPLES, n_bits: int = SKETCH_BITS) -> int:
    """The number of bits in which two sketches of sets this similar differ."""
    return math.floor(n_bits / 2 * (1 - math.exp(-4 * samples * (1 - min(1, max(0, similarity))) / n_bits)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            sets = shingle_sets(part.column(1).to_pylist())
            samples = np.array([minhashes(x) for x in sets]).reshape(len(sets), SAMPLES)
            keys = _mix((samples.astype(np.uint64) * _BAND[:SAMPLES]).reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            of_set = [np.array([x.sum(dtype=np.uint64), _mix(x).sum(dtype=np.uint64)]).tobytes() + len(x).to_bytes(4) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_id": pa.array(of_set, pa.binary()),
                "keys": pa.ListArray.from_arrays(np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32), keys.ravel().view(np.int64)),
                "sketch": pa.array([row.tobytes() for row in odd_sketches(samples)], pa.binary()),
            })


def _large_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns rows ``doc_id, component, keys, text`` into the same with a large sketch in place of the text."""
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            *columns, texts = batch.slice(start, 512).columns
            samples = np.array([minhashes(x, FINE_SAMPLES) for x in shingle_sets(texts.to_pylist())])
            sketches = pa.array([row.tobytes() for row in odd_sketches(samples, FINE_BITS)], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, sketches], ["doc_id", "component", "keys", "sketch"])


Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _short_run_pairs(sketches: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs of rows within the short runs, with the number of bits in which they differ: one step apart, two steps apart, and so on."""
    lengths = stops - starts
    stop = np.repeat(np.where(lengths <= SHORT_RUN, stops, 0), lengths)
    rows = np.arange(len(stop))
    for step in range(1, SHORT_RUN):
        first = rows[rows + step < stop]
        if not len(first):
            break
        yield first, first + step, np.bitwise_count(sketches[first] ^ sketches[first + step]).sum(axis=1)


def _one_partner_each(sketches: np.ndarray, groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, most: int) -> Pairs:
    """Link each row to the nearest one of its run, if they differ in ``most`` bits at most.

    In a long run, rows that are surely near a row before them go with that one, and only the rest look
    for their nearest.
    """
    least, partner = np.full(len(sketches), most + 1), np.full(len(sketches), -1)
    for first, second, apart in _short_run_pairs(sketches, starts, stops):
        for row, other in ((first, second), (second, first)):
            nearer = apart < least[row]
            least[row[nearer]], partner[row[nearer]] = apart[nearer], other[nearer]
    for start, stop in zip(starts, stops, strict=True):
        left = np.arange(start, stop) if stop - start > SHORT_RUN else np.zeros(0, int)
        while len(left):  # the first row left leads
            apart = np.bitwise_count(sketches[start:stop] ^ sketches[left[0]]).sum(axis=1)
            near = apart[left - start] <= most // 2
            near[0] = False
            partner[left[near]] = left[0]
            apart[left[0] - start] = SKETCH_BITS
            if apart.min() <= most:
                partner[left[0]] = start + apart.argmin()
            left = left[1:][~near[1:]]
    linked = np.flatnonzero(partner >= 0)
    yield partner[linked], linked


def _between_groups(sketches: np.ndarray, groups: np.ndarray, starts: np.ndarray, stops: np.ndarray, most: int) -> Pairs:
    """All pairs within a run that differ in ``most`` bits at most and aren't yet in one group."""
    for first, second, apart in _short_run_pairs(sketches, starts, stops):
        wanted = (apart <= most) & (groups[first] != groups[second])
        yield first[wanted], second[wanted]
    for start, stop in zip(starts, stops, strict=True):
        if stop - start > SHORT_RUN:
            # Rows of the largest group come last, so that only the others look for partners.
            of_run, size = np.unique(groups[start:stop], return_counts=True)
            largest = of_run[size.argmax()]
            left = start + np.argsort(groups[start:stop] == largest, kind="stable")
            for k in range(stop - start - size.max()):
                rest = left[k + 1 :]
                near = rest[(np.bitwise_count(sketches[rest] ^ sketches[left[k]]).sum(axis=1) <= most) & (groups[rest] != groups[left[k]])]
                yield np.full(len(near), left[k]), near


class Runs:
    """Rows ``run, key, doc_id, sketch, component`` and perhaps ``keys``, sorted by run, and where each run starts and stops."""

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.table = pa.Table.from_batches(batches)
        self.keys, self.ids, self.groups = (self.table.column(name).to_numpy() for name in ("key", "doc_id", "component"))
        self.sketches = np.frombuffer(b"".join(self.table.column("sketch").to_pylist()), np.uint64).reshape(len(self.ids), -1)
        run = self.table.column("run").to_numpy()
        self.starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        self.stops = np.append(self.starts[1:], len(self.ids))

    def pairs(self, choose: Callable[..., Pairs], most: int) -> Pairs:
        return choose(self.sketches, self.groups, self.starts, self.stops, most)

    def named(self, pairs: Pairs) -> pa.RecordBatch:
        """The ids ``a, b`` of pairs of rows, the smaller one first."""
        found = list(pairs)
        a, b = (self.ids[np.concatenate([pair[side] for pair in found] or [np.zeros(0, int)])] for side in (0, 1))
        return pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _nearest_partners(similarity: float) -> Callable[[Runs], pa.RecordBatch]:
    """``key, doc_id, apart, partner``: each row and one like it in its run. ``apart`` is 0 for all that are surely near."""

    def find(runs: Runs) -> pa.RecordBatch:
        most = most_differing_bits(similarity)
        [(partner, row)] = runs.pairs(_one_partner_each, most)
        apart = np.bitwise_count(runs.sketches[partner] ^ runs.sketches[row]).sum(axis=1, dtype=np.int64)
        apart[apart <= most // 2] = 0
        return pa.RecordBatch.from_pydict({"key": runs.keys[row], "doc_id": runs.ids[row], "apart": apart, "partner": runs.ids[partner]})

    return find


def _undecided(similarity: float) -> Callable[[Runs], pa.RecordBatch]:
    """The rows ``key, doc_id, component`` that have a likely partner outside their group."""

    def find(runs: Runs) -> pa.RecordBatch:
        marked = np.zeros(len(runs.ids), bool)
        for first, second in runs.pairs(_between_groups, most_differing_bits(similarity)):
            marked[first] = marked[second] = True
        return pa.RecordBatch.from_pydict({"key": runs.keys[marked], "doc_id": runs.ids[marked], "component": runs.groups[marked]})

    return find


def _likely_by_large_sketch(similarity: float) -> Callable[[Runs], pa.RecordBatch]:
    """Pairs ``a, b`` between groups that large sketches find alike, each under the first key only that has both."""

    def find(runs: Runs) -> pa.RecordBatch:
        keys = [set(x) for x in runs.table.column("keys").to_pylist()]

        def once(pairs: Pairs) -> Pairs:
            for first, second in pairs:
                here = [min(keys[i] & keys[j], default=None) == key for i, j, key in zip(first.tolist(), second.tolist(), runs.keys[first].tolist(), strict=True)]
                here = np.array(here, bool)
                yield first[here], second[here]

        return runs.named(once(runs.pairs(_between_groups, most_differing_bits(similarity, FINE_SAMPLES, FINE_BITS))))

    return find


def _in_runs(work: Callable[[Runs], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hands ``work`` rows sorted by run, their first column, so that it gets each run whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last run's rows: they may go on in the next batch
        for batch in batches:
            run = batch.column(0).to_numpy()
            if not len(run):
                continue
            start = int(np.searchsorted(run, run[-1]))  # of the batch's last run
            if start or held and held[-1].column(0)[0].as_py() != run[0]:
                yield work(Runs([*held, batch.slice(0, start)]))
                held = []
            held.append(batch.slice(start))
        if held:
            yield work(Runs(held))

    return find


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows ``row, column, a, b, text``, each cell's texts (without ``b``) before its pairs, into confirmed links ``a, b``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, sets = None, {}
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                linked: list[tuple[int, int]] = []
                *columns, texts = (column.to_pylist() for column in part.columns)
                for row, column, a, b, shingles in zip(*columns, shingle_sets(texts), strict=True):
                    if cell != (row, column):
                        cell, sets = (row, column), {}
                    if b is None:
                        sets[a] = shingles
                        continue
                    union = len(np.union1d(sets[a], sets[b]))
                    if 100 * (len(sets[a]) + len(sets[b]) - union) >= percent * union:
                        linked.append((a, b))
                yield pa.RecordBatch.from_pydict({"a": pa.array([x[0] for x in linked], pa.int64()), "b": pa.array([x[1] for x in linked], pa.int64())})

    return confirm


def by_band(sets: DataFrame, work: Callable[[Runs], pa.RecordBatch], schema: str, *more: Column) -> DataFrame:
    """What ``work`` finds among the rows of ``sets (keys, doc_id, sketch, component)`` that share a band's key.

    Any two rows with a common key meet in a run. If the key has several blocks, a row goes to one run
    with each block but its own.
    """
    bands = sets.select(F.explode("keys").alias("band"), "doc_id", "sketch", "component", *more)
    key, blocks = F.col("band.key"), F.col("band.blocks")
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    runs = F.when(blocks == 1, F.array(key)).otherwise(F.transform(others, lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other))))
    # In the order of ids, so that all runs of a key choose the same leaders.
    return (bands.select(F.explode(runs).alias("run"), key.alias("key"), *bands.columns[1:])
            .repartition("run").sortWithinPartitions("run", "doc_id").mapInArrow(_in_runs(work), schema))


def with_shared_keys(sets: DataFrame) -> DataFrame:
    """``sets`` that share a band's key with another, with those ``keys`` only, and the number of blocks for each.

    Most keys belong to one set, so this spares most sketches the way to each of their bands.
    """
    keys = sets.select("doc_id", F.explode("keys").alias("key"))
    blocks = F.when(F.col("n") > LONGEST_RUN, F.ceil(2 * F.col("n") / LONGEST_RUN)).otherwise(1).cast("long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", blocks.alias("blocks"))
    return sets.drop("keys").join(keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set(F.struct("key", "blocks")).alias("keys")), "doc_id")


def ends(pairs: DataFrame) -> DataFrame:
    """Each ``doc_id`` that is in a pair ``a, b``."""
    return pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()


def sieved(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` isn't in ``ids``, so that a join needn't shuffle them all.

    Only hashes with ``SLOTS`` values are broadcast, however many ids there are. With many more ids than
    that, most rows pass.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int")
    wanted = ids.select(slot.alias("slot")).distinct()
    return rows.withColumn("slot", slot).join(F.broadcast(wanted), "slot", "left_semi").drop("slot")


def confirmed_links(texts: DataFrame, pairs: DataFrame, percent: int, cells: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose whole shingle sets are ``percent`` % alike or more.

    The pairs are dealt over a grid of ``cells`` x ``cells``. A text goes once to each cell where it has
    partners, however many those are.
    """
    dealt = pairs.select(*[F.pmod(F.xxhash64(side), F.lit(cells)).alias(place) for side, place in (("a", "row"), ("b", "column"))], "a", "b")
    wanted = dealt.select("row", "column", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sent = wanted.join(sieved(texts, ends(pairs)), "doc_id").select("row", "column", F.col("doc_id").alias("a"), F.lit(None).cast("long").alias("b"), "text")
    return durable(
        sent.unionByName(dealt.withColumn("text", F.lit(None).cast("string")))
        .repartition("row", "column").sortWithinPartitions("row", "column", F.col("b").isNotNull())
        .mapInArrow(_confirm(percent), "a long, b long"))


def with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the component that the links give each one's ``doc_id``, its own if none."""
    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("found"))
    return sets.join(groups, "doc_id", "left").withColumn("component", F.coalesce("found", "doc_id")).drop("found")


def link_sets(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Give each set its component.

    At first each set is compared with its nearest partner in every band, which joins most copies
    without pairing them all. A set that finds no such partner has no others either. Those of the rest
    that have likely partners outside their group get large sketches, and the pairs that these find
    likely are compared as well.
    """
    cells = math.ceil(sets.count() / SETS_PER_CELL) + 1
    pair, least = "a long, b long", percent / 100
    meeting = durable(with_shared_keys(sets.select("doc_id", "sketch", "keys")))
    nearest = durable(
        by_band(meeting.withColumn("component", F.col("doc_id")), _nearest_partners(least - SLACK), "key long, doc_id long, apart long, partner long")
        .groupBy("key", "doc_id").agg(F.min(F.struct("apart", "partner")).alias("best"))
        .select(F.least("doc_id", "best.partner").alias("a"), F.greatest("doc_id", "best.partner").alias("b")).where("a != b").distinct())
    sure = confirmed_links(texts, nearest, percent, cells)
    paired = meeting.join(ends(nearest), "doc_id", "left_semi")
    undecided = durable(
        by_band(with_components(paired, sure), _undecided(least - SLACK), "key long, doc_id long, component long")
        .groupBy("doc_id", "component").agg(F.collect_set("key").alias("keys")))
    undecided = durable(with_shared_keys(undecided))
    sketched = durable(
        sieved(texts, undecided).join(undecided, "doc_id").select("doc_id", "component", "keys", "text")
        .mapInArrow(_large_sketches, "doc_id long, component long, keys array<struct<key: long, blocks: long>>, sketch binary"))
    between = durable(by_band(sketched, _likely_by_large_sketch(least - FINE_SLACK), pair, F.col("keys.key").alias("keys")).where("a != b").distinct())
    return with_components(sets, sure.unionByName(confirmed_links(texts, between, percent, cells)))


def group_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of five-word shingles share ``percent`` % of their union or
    more; ``component_id`` is the smallest id that links lead to, and that document is kept. Words are
    lower-cased (A to Z only) and split at white space. A text of fewer than five words is one shingle.
    Null texts, and those without words, have no shingles and no links. Rows that repeat an id count as
    one document; rows without an id are linked to nothing. An empty table gives an empty result. Other
    columns are ignored.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    signed = durable(texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch binary")
                     .withColumn("salt", salt_of("doc_id", SALTS)))
    one = [F.first(column).alias(column) for column in ("keys", "sketch")]
    sets = durable(
        signed.where("set_id is not null and doc_id is not null")
        .groupBy("set_id", "salt").agg(F.min("doc_id").alias("doc_id"), *one)
        .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.collect_set("salt").alias("salts"), *one))
    named = link_sets(texts, sets, percent).select("set_id", F.explode("salts").alias("salt"), F.col("component").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, ["set_id", "salt"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One document of each group of near copies, columns unchanged; documents without an id stay."""
    dropped = group_near_copies(docs, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
