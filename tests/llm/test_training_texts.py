"""Fill-in-the-middle and importance resampling against plain restatements, on small made-up rows."""

import hashlib
import io
import math
import random
import re
import zlib

import pytest
import zstandard
from pyspark.sql import functions as F

from phototags.llm import fill_middle, importance

DOCS = "doc_id long, text string, n long, packed string, score int"
ODD_TEXTS = [None, "", " \t\n", "a", "a", "ab<P>c", "<", "<S", "x<M", "é日本語 😀 x", "one two" * 40_000, "é" * 70_000, " " * 70_000, "S>P>M><<<"]


def documents(spark, texts):
    """Documents numbered from 0, one more without an id, and columns whose names the operators use themselves."""
    rows = [(i, text, -1, "p", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", -1, "p", -1)], DOCS)


def by_id(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def plain_cut(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    return ODD_TEXTS + ["".join(draw.choices(["a", "B", "word", " ", "\n", "<", "S>", "é", "😀", "7"], k=draw.randint(1, 60))) for _ in range(300)]


def test_middles_match_a_plain_cut(spark, texts):
    docs = documents(spark, texts)
    found = fill_middle.digests(fill_middle.fill_in_middle(fill_middle.pack_texts(docs)))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text, *_ in docs.collect():
        *shape, output = plain_cut(doc_id, text)
        expected.append((doc_id, *shape, sha(output), sha(text or "")))
    assert by_id(found) == sorted(expected, key=str)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert fill_middle.digests(fill_middle.fill_in_middle(fill_middle.pack_texts(docs.limit(0)))).count() == 0


def test_packed_texts_are_plain_zstandard_files():
    text = "".join(random.Random(4).choices("ab é\n", k=300_000)).encode()
    packed = fill_middle.PackedText.pack(text[i : i + 777] for i in range(0, len(text), 777))
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(packed), read_across_frames=True).read() == text
    frames = fill_middle.PackedText(packed)
    assert len(frames.bytes) > 4 and b"".join(frames.between(70_000, 200_001)) == text[70_000:200_001]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_sample(docs, target, percent, least):
    def counts(texts):
        found = [0] * 10_000
        for text in texts:
            for feature in features(text)[1]:
                found[zlib.crc32(feature.encode()) % 10_000] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows = []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((row for row in rows if row[1] >= least), key=lambda row: (-row[4], math.inf if row[0] is None else row[0]))
    ranks = {row[0]: i + 1 for i, row in enumerate(eligible[: len(eligible) * percent // 100])}
    return sorted(((i, n, w, score, ranks.get(i)) for i, _, n, w, score in rows), key=str)


@pytest.mark.parametrize("percent", [0, 5, 30, 100])
def test_resampling_matches_a_full_sort(spark, percent):
    draw = random.Random(6)
    texts = [None, "", "A b-c", "x" * 3000, *(" ".join(draw.choices(["Alpha", "beta,", "γ", "7", "delta-e", "ζeta"], k=draw.randint(1, 60))) for _ in range(400))]
    docs = documents(spark, texts)
    target = ["beta beta γ alpha 7", None, "delta e delta e"]
    found = importance.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), percent)
    assert by_id(found) == plain_sample([(row["doc_id"], row["text"]) for row in docs.collect()], target, percent, 20)


def test_resampling_draws_among_repeated_rows(spark):
    docs = spark.createDataFrame([(7, "same words " * 20)] * 50 + [(8, "same words " * 20)] * 50, "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    ranks = [row["rank"] for row in importance.resample(docs, target, 30).collect() if row["rank"]]
    assert sorted(ranks) == list(range(1, 31))
    assert importance.resample(docs.limit(0), target).count() == 0


def test_long_texts_are_counted_whole(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "Cd", "é", "x" * 90], k=2000))
    whole = list(importance.feature_buckets(text.encode()))
    word_lists = importance.word_lists
    monkeypatch.setattr(importance, "word_lists", lambda data: word_lists(data, 40))
    pieces = list(importance.feature_buckets(text.encode()))
    assert len(pieces) > 100 and sum(n for n, _ in pieces) == whole[0][0] == 2000
    assert sorted(b for _, found in pieces for b in found) == sorted(whole[0][1])


def test_cutoff_counts_ties(spark):
    rows = spark.createDataFrame([(k,) for k in [5, 5, 5, -9, 10**12, 7]], "k long")
    assert [importance.cutoff(rows, "k", k) for k in range(1, 7)] == [(-9, 0, 1), (5, 1, 4), (5, 1, 4), (5, 1, 4), (7, 4, 5), (10**12, 5, 6)]
    assert rows.where(importance.first_rows(rows, ["k"], 1)).select(F.max("k")).first()[0] == -9
