"""The language model against a plain one that counts runs in dictionaries, on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototags.llm import language_model as lm


def plain_scores(docs):
    """Base and model score by the same formulas, from exact counts."""
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), "\n"] for i, text, _ in docs}
    counts = Counter()
    for i, _, trained in docs:
        if trained:
            padded = [" ", " ", *tokens[i]]
            counts.update(tuple(padded[k - n : k + 1]) for k in range(2, len(padded)) for n in range(3))
            counts[(" ",)] += 1
            counts[(" ", " ")] += 1
    words = [run for run in counts if len(run) == 1 and run != (" ",)]
    total = sum(counts[run] for run in words)

    def probability(run):
        if len(run) == 1:
            return (counts[run] + 1) / (total + len(words) + 1)
        context = counts[run[:-1]]
        weight = max(1, context) ** 0.75
        return (counts[run] + weight * probability(run[1:])) / (context + weight)

    result = {}
    for i, found in tokens.items():
        padded = [" ", " ", *found]
        result[i] = (len(found), sum(counts[(t,)] > 0 for t in found), total, sum(math.log10(probability((t,))) for t in found),
                     sum(math.log10(probability(tuple(padded[k - 2 : k + 1]))) for k in range(2, len(padded))))
    return result


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(8)
    texts = [None, "", " \n", "a", "A a  a\ta", "x" * 5000, "only here once é"]
    texts += [" ".join(draw.choices("the of a An cat dog sat, on mat é 😀".split(), range(11, 0, -1), k=draw.randint(1, 40))) for _ in range(200)]
    return [(i, text, i % 7 != 2) for i, text in enumerate(texts)]


@pytest.mark.parametrize("stretch", [1 << 20, 30])
def test_scores_match_plain_counts(spark, docs, monkeypatch, stretch):
    word_lists = lm.word_lists
    monkeypatch.setattr(lm, "word_lists", lambda text: word_lists(text, stretch))
    monkeypatch.setattr(lm, "BLOCK", 400)
    table = spark.createDataFrame(docs, "doc_id long, text string, trained boolean").withColumn("score", F.lit("other")).repartition(3)
    found = lm.score_texts(table, F.col("trained")).collect()
    expected = plain_scores(docs)
    assert len(found) == len(docs)
    for row in found:
        n, known, total, base, score = expected[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (n, known, total)
        assert row["base_score"] == pytest.approx(base, abs=1e-9 * n)
        assert row["score"] == pytest.approx(score, abs=0.03 * n)  # counts above ten are quantised


def test_odd_tables(spark, docs):
    table = spark.createDataFrame(docs[:9], "doc_id long, text string, trained boolean")
    assert lm.score_texts(table.limit(0), F.col("trained")).count() == 0
    untrained = lm.score_texts(table, F.lit(None).cast("boolean")).collect()
    assert len(untrained) == 9 and all(row["n_known"] == row["train_tokens"] == 0 and row["score"] == 0 for row in untrained)
    twice = lm.score_texts(table.union(table).withColumn("doc_id", F.lit(None)), F.lit(True))
    assert twice.count() == 18 and twice.where("doc_id is null and n_known = n_tokens").count() == 18


@pytest.mark.parametrize("limit", [50, 5_000, 1 << 40])
def test_sorted_numbers_are_found(limit):
    draw = np.random.default_rng(3)
    values = np.unique(draw.integers(0, limit, 3000))
    coded = lm.EliasFano(values, limit)
    places = np.arange(len(values))
    assert (coded[places] == values).all() and (coded.find(values) == places).all()
    others = np.setdiff1d(draw.integers(0, limit, 3000), values)
    assert (coded.find(others) == -1).all()


def test_runs_are_counted_in_the_trie():
    draw = np.random.default_rng(4)
    keys, counts = draw.integers(0, 1 << 20, 50_000) << 8, draw.integers(1, 4, 50_000)
    totals = Counter()
    for key, n in zip(keys.tolist(), counts.tolist()):
        totals[key] += n
    asked = np.array([*totals, *(draw.integers(0, 1 << 20, 1000) << 8) + 1])
    levels = lm.RunTrie(keys, counts).look_up(asked)
    assert levels.tolist() == lm.level_of(np.array([totals[key] for key in asked.tolist()])).tolist()
    assert lm.RunTrie(keys[:0], counts[:0]).look_up(asked).sum() == 0
