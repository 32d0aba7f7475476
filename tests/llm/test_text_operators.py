"""The text operators against plain restatements, on small made-up rows with nulls, repeats and extra columns."""

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from phototags.llm import byte_bpe, exact_dedup, mixing, near_dedup, nearest, page_text, personal_data, queries, toxicity, url_filter, word_pieces

DOCS = "doc_id long, text string, source string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, sources=("a", "b", None)):
    """Documents numbered from 0, with a column whose name the operators use themselves."""
    return spark.createDataFrame([(i, text, sources[i % len(sources)], -1) for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def words():
    draw = random.Random(5)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]


ODD_TEXTS = [None, "", " \t\n", "a", "a", "It's 12 o'clock\n\n  now ", "é日本語 😀 x", "x" * 3000, "ab" * 1500, " " * 500, "Don't  STOP!!", "0" * 700]


def rows(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def test_exact_copies(spark):
    docs = documents(spark, [*ODD_TEXTS, "a b", "a  b", "ab", "ba"])
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(i)
    expected = []
    for body, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i]), i))
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(body.encode()).hexdigest()) for i in ids]
    assert rows(exact_dedup.label_copies(docs), "*") == sorted(expected, key=str)
    twice = docs.unionByName(docs)
    kept = exact_dedup.drop_copies(twice)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.label_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("longest_run", [near_dedup.LONGEST_RUN, 6])
def test_near_copies_match_all_pairs(spark, words, monkeypatch, longest_run):
    monkeypatch.setattr(near_dedup, "LONGEST_RUN", longest_run)
    draw = random.Random(3)
    texts = [*ODD_TEXTS]
    for _ in range(12):
        base = draw.choices(words, k=draw.randint(6, 120))
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append("\n".join(copy).upper())
    sets = []
    for text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and least[j] < least[i] and 100 * len(a & b) >= 75 * len(a | b):
                    least[i], changed = least[j], True
                    least[j] = min(least[j], least[i])
    expected = [(i, len(sets[i]), least[i], least[i] == i) for i in range(len(texts))]
    docs = documents(spark, texts)
    assert rows(near_dedup.group_near_copies(docs), "doc_id", "n_shingles", "component_id", "kept") == sorted(expected, key=str)
    assert near_dedup.drop_near_copies(docs).count() == sum(kept for *_, kept in expected)
    assert near_dedup.group_near_copies(docs.limit(0)).count() == 0


def test_a_key_of_many_sets_is_cut_into_runs(spark):
    sets = spark.range(10_000).selectExpr("id doc_id", "id component", "array(7L, id + 8) keys", "cast(repeat('x', 64) as binary) sketch")

    def seen(runs):
        return pa.RecordBatch.from_pydict({"size": runs.stops - runs.starts, "ids": [runs.ids[a:b] for a, b in zip(runs.starts, runs.stops, strict=True)]})

    runs = near_dedup.by_band(near_dedup.with_shared_keys(sets), seen, "size long, ids array<long>").toPandas()
    assert 0 < runs["size"].max() < 4600
    together = np.zeros((10_000, 10_000), bool)
    for ids in runs.ids:
        together[np.ix_(ids, ids)] = True
    assert together.all()


def test_groups_joined_by_one_badly_sketched_pair(spark):
    # Made up for the test: small sketches put the first texts of both groups, 76 % alike, at less than 63 %,
    # and each has nearer partners in its own group. No other pair joins the groups.
    shared, texts = [f"c1605x{i}" for i in range(300)], []
    for side in "ab":
        own = [f"{side}1605x{i}" for i in range(46)]
        texts += [" ".join(shared + own), *(" ".join(shared[:cut] + shared[cut + 70 :] + own) for cut in range(0, 231, 32))]
    found = near_dedup.group_near_copies(documents(spark, texts))
    assert rows(found.where("kept"), "doc_id") == [(0,)]


def test_large_sketches_tell_near_copies_from_almost_near_ones():
    draw = np.random.default_rng(8)
    for shared, similar in ((870, True), (800, False)):  # of 1,000 shingles each: similarities of 0.77 and 0.67
        most = near_dedup.most_differing_bits(0.75 - near_dedup.FINE_SLACK, near_dedup.FINE_SAMPLES, near_dedup.FINE_BITS)
        for _ in range(20):
            shingles = draw.integers(0, 1 << 63, 2000 - shared, dtype=np.uint64)
            samples = np.array([near_dedup.minhashes(part, near_dedup.FINE_SAMPLES) for part in (shingles[:1000], shingles[-1000:])])
            a, b = near_dedup.odd_sketches(samples, near_dedup.FINE_BITS)
            assert (np.bitwise_count(a ^ b).sum() <= most) == similar


def test_encoding_equals_the_public_tokeniser(spark):
    with open(queries.rank_file(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, ODD_TEXTS)
    got = {row["doc_id"]: row for row in byte_bpe.encode_documents(spark, docs, queries.rank_file(), keep_ids=True).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert got[i]["ids"] == public.encode_ordinary(text or "")
        assert got[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.encode_documents(spark, docs.limit(0), queries.rank_file()).count() == 0


def test_white_space_and_signs_split_as_in_the_public_tokeniser():
    with open(queries.rank_file(), "rb") as file:
        pairs = byte_bpe.from_ranks(file.read())
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for start in range(0, 0x3100, 16):
        text = " ".join(f"a{chr(c)}{chr(c)}b" for c in range(start, start + 16))
        assert pairs.encode(text) == public.encode_ordinary(text), hex(start)


def test_longest_match_counts():
    tokens = [b"a", b"b", b"c", b"ab", b"abcd", b"bc", b"cab", b" ", b" a"]
    counter = word_pieces.PieceCounter(tokens)

    def greedy(word):
        n = 0
        while word:
            best = max((t for t in tokens if word.startswith(t)), key=len, default=None)
            if best is None:
                return 1
            word, n = word[len(best) :], n + 1
        return n

    draw = random.Random(1)
    for _ in range(3000):
        word = b" " + "".join(draw.choices("abcd", k=draw.randint(0, 12))).encode()
        assert counter.count(word) == greedy(word), word


@pytest.mark.parametrize("scale", [64, 4096])
def test_search_equals_sorting_all_scores(spark, scale):
    draw = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in draw.normal(size=(150, 6)).round(1)] + [[1.0] * 6] * 30
    table = [(i, v) for i, v in enumerate(vectors)] + [(200, None), (201, []), (202, [1.0, None]), (203, [float("nan")]), (204, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame([(i, v, 1) for i, v in table], "vec_id long, embedding array<double>, rank int")
    whole = np.floor(np.array(vectors) * scale)
    scores = (whole @ whole.T).astype(int)
    expected = []
    for i in range(0, len(vectors), 20):
        best = sorted((-int(s), j) for j, s in enumerate(scores[i]) if j != i)[:7]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert rows(nearest.top_k(df, F.col("vec_id") % 20 == 0, k=7, scale=scale), "query_id", "rank", "vec_id", "score") == sorted(expected, key=str)
    assert nearest.top_k(df.where("vec_id < 5"), F.col("vec_id") == 0, k=7).count() == 4
    assert nearest.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_mix_reaches_its_targets(spark, words):
    draw = random.Random(9)
    docs = documents(spark, [" ".join(draw.choices(words, k=40)) for _ in range(3000)] + [None, ""], sources=("a", "a", "a", "b", "b", None))
    plan = mixing.plan_mix(docs).toPandas()
    assert (plan.taken <= 3 * plan["size"]).all()
    by_target = plan.groupby("target").agg(size=("size", "sum"), taken=("taken", "sum"))
    assert abs(by_target.index.to_series().sum() - plan["size"].sum()) < 1
    assert (abs(by_target.taken / by_target.index - 1) < 0.1).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_full_sources_pass_on_their_excess(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 10, 8.0), ("c", 80, 1.0)], "source string, size long, weight double")
    assert rows(mixing.source_targets(sources), "source", "target") == [("a", 30.0), ("b", 30.0), ("c", 40.0)]


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld&nbsp;text<br>here<p>x
<aside>See also</aside><p>Last &lt;one&gt;.</p><section id="comments"><p>Great!</p></section></article><form><p>Mail</p></form><script>if (a<b) "</p>"</script><footer>End"""


def test_main_text_of_pages(spark):
    assert page_text.main_text(PAGE) == "Head & line First bold text here x Last <one>."
    assert page_text.main_text("<div class=menu>Go</div><div><p>Only a plain page.</p><p>Two lines.</p></div>") == "Only a plain page. Two lines."
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (3, "u", "<p", "x")], "page_id long, url string, html string, text string")
    assert rows(page_text.extract_pages(pages), "page_id", "n_chars") == [(1, 46), (2, 0), (3, 0), (3, 0)]
    assert page_text.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<div><p>One</p><div class='ad'>Buy</div><p>Two, longer</p><figure>x</figure><p>Three</p></div>",
    "<div><div>One</div><div class='ad'>Buy</div><div>Two, longer</div><aside>x</aside>Three</div>",
    "<div><section><p>One</p></section><form>Mail</form><div><p>Two, longer</p></div><aside>x</aside><section><p>Three</p></section></div>",
])
def test_adverts_do_not_end_a_text(page):
    around = "<body><div><nav>Home</nav>{}<aside>See also</aside><div><p>Imprint</p></div></div>"
    assert page_text.main_text(around.format(page)) == "One Two, longer Three"


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><h1>Head</h1><p>Text</p></article><div class='sidebar-left'>x</div></div>",
    "<div class='site-header'>x</div><div><div class='post-header'><h1>Head</h1></div><p>Text</p></div>",
    "<div class='no-sidebar'><h1>Head</h1><p>Text</p></div>",
    "<div id='sidebar'><main><h1>Head</h1><p>Text</p></main></div><div class='comments-area'><article>Great!</article></div>",
    "<article><div class='entry-header'><h1>Head</h1></div><p>Text</p><div class='wide related-posts'>x</div></article>",
    "<article><div class='header'><h1>Head</h1></div><p>Text</p><div class='ad-slot-3'>x</div></article>",
])
def test_only_whole_names_set_elements_apart(page):
    assert page_text.main_text(f"<body>{page}</body>") == "Head Text"


def test_urls_by_rule_and_by_template(spark):
    rules = [("block", "bad.com/"), ("allow", "ok.bad.com/x")]
    urls = ["HTTP://Ok.BAD.com/x1?q", "http://bad.com/", "http://notbad.com/x", "http://bad.com", "no url", None]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    assert rows(url_filter.judge_urls(pages, rules), "page_id", "host", "path", "rule", "verdict") == [
        (0, "ok.bad.com", "/x1", "ok.bad.com/x", "allow"), (1, "bad.com", "/", "bad.com/", "block"), (2, "notbad.com", "/x", None, "allow"),
        (3, "bad.com", "", None, "allow"), (4, "", "", None, "allow"), (5, "", "", None, "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_templates_learn_from_labelled_paths(spark):
    paths = [("h.com", [kind, "*"], 50, labelled, rejected) for kind, labelled, rejected in (("spam", 40, 40), ("junk", 30, 30), ("news", 40, 0), ("new", 0, 0))]
    tree = url_filter.template_tree(spark.createDataFrame(paths, "host string, segments array<string>, n long, labelled long, rejected long"))
    assert {row["template"] for row in tree.collect()} == {"/junk|spam/*", "/news/*", "/new/*"}


def test_certain_personal_data_follows_the_patterns():
    # Addresses and numbers here are invented.
    text = "a@b.com_x@y.org 1.2.3.4.5.6.7.8 999.1.1.1 @@q@b.c 4111 1111 1111 1111 +1 (319) 555-5132"
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = personal_data.certain_spans(text)
    assert [(a, b) for kind, a, b in found if kind == "email"] == [m.span() for m in email.finditer(text)]
    assert [text[a:b] for kind, a, b in found if kind != "email"] == ["1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (319) 555-5132"]
    assert personal_data.certain_spans("9" * 200_000 + "@" * 1000) == []


def test_the_field_parts_numbers_side_by_side(spark):
    # Addresses and numbers here are invented.
    draw = random.Random(4)
    numbers = [f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}" for _ in range(60)]
    texts = [f"call {n} or write to me{i}@mail.example.com from 10.0.{i}.7 today" for i, n in enumerate(numbers)] + ["card 4111111111111111 here", "code A12B9", "year 1999"] * 5
    docs = documents(spark, [*texts, f"see {numbers[0]} 4111111111111111 there", None])
    row = personal_data.find_personal_data(spark, docs, personal_data.train(texts)).where(F.col("doc_id") == len(texts)).first()
    assert (row["n_card"], row["n_phone"], row["spans"]) == (0, 0, "card:22:38,phone:4:21")


def test_toxic_words_are_learned_from_document_labels(spark, words):
    # The abusive words are invented.
    draw = random.Random(6)
    bad = ["grolk", "grolker", "smurk", "vlatz"]

    def text(toxic):
        chosen = draw.choices(words, k=60)
        for _ in range(3 * toxic):
            chosen.insert(draw.randrange(60), draw.choice(bad))
        return " ".join(chosen)

    tagger = toxicity.train([text(True) for _ in range(60)], [text(False) for _ in range(200)])
    docs = documents(spark, [text(i % 2 == 0) for i in range(60)] + ODD_TEXTS)
    scored = toxicity.score_documents(spark, docs, tagger).toPandas().set_index("doc_id")
    assert (scored.predicted[:60:2] == 1).all() and (scored.predicted[1:60:2] == 0).all() and (scored.predicted[60:] == 0).all()
    assert scored.score.between(0, 1).all()


def test_marginals_equal_the_sum_over_all_taggings():
    links = np.array([[0.2, -1.0], [0.3, 0.9]])
    tagger = toxicity.SpanTagger({"bad": 2.0, "worse": 3.0}, -1.5, links)
    votes = [0.0, 0.0, 2.0, 0.0, 3.0, 0.0]
    total = marked = 0.0
    for tags in np.ndindex(*[2] * len(votes)):
        before, weight = 0, 0.0
        for tag, vote in zip(tags, votes, strict=True):
            weight += links[before, tag] + tag * (vote - 1.5)
            before = tag
        total += np.exp(weight)
        marked += np.exp(weight) * tags[4]
    assert tagger.marginals([2, 4], [2.0, 3.0], 6)[1] == pytest.approx(marked / total)


def test_pipeline_keeps_the_documents_columns(spark, scratch):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        assert docs.columns == columns
    assert docs.count() > 0
