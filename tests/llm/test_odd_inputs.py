"""Text operators on inputs that are large or strange; all rows are made up."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from phototags.llm import nearest, page_text, personal_data, toxicity


@pytest.mark.parametrize(("page", "text"), [
    ("One<hr>Two", "One Two"),
    ('<article><p class="share">Share price rose</p><h2 id="search">Search</h2></article>', "Share price rose Search"),
    ('<article><p>A</p><div class="alert">Site notice</div><ul class="share"><li>x</ul><p>B</p></article>', "A B"),
    ("<div><p>First part of it</p><div class=ad>x</div><p>second</p></div><div><p>other</p></div>", "First part of it second"),
])
def test_page_text(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<i>x", "<i></b>x", "<div><p>A</p></div><div class=ad>x</div>"])
def test_pages_take_time_in_proportion(piece):
    def seconds(n):
        start = time.process_time()
        page_text.main_text(piece * n)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)


@pytest.mark.parametrize("large", [2_000_000, 20_000_000])
def test_large_components_are_multiplied_exactly(spark, large):
    draw = random.Random(3)
    vectors = [[float(draw.choice([1, -1]) * large + draw.randint(0, 9)), draw.uniform(-9, 9), float(i)] for i in range(60)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = [[int(np.floor(64 * x)) for x in v] for v in vectors]
    expected = []
    for q in range(0, 60, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], other)), i) for i, other in enumerate(whole) if i != q)
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    found = nearest.top_k(table, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == expected


def test_toxicity_ignores_columns_of_the_documents(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    text = lambda i: " ".join([*(word() for _ in range(12)), "zzfoul" if i % 3 == 0 else word(), *(word() for _ in range(9))])
    docs = spark.createDataFrame([(i, text(i), i % 2) for i in range(300)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0).alias("toxic"))
    kept = toxicity.drop_toxic(spark, docs, labels)
    assert kept.columns == docs.columns and sorted(row["doc_id"] for row in kept.collect()) == [i for i in range(300) if i % 3]


def test_long_lists_of_addresses():
    draw = random.Random(1)
    addresses = [".".join(str(draw.randint(0, 255)) for _ in range(4)) for _ in range(20_000)]
    field = personal_data.train(["call 0151-555-0101 or +49 151 5550101, mail a@b.example", " ".join(addresses[:5])])
    text = " ".join(addresses)
    start = time.process_time()
    certain, spans = field.spans(text)
    assert time.process_time() - start < 2
    assert [text[a:b] for _, a, b in certain] == addresses and set(certain) <= set(spans)
