"""Toxic passages tagged by a linear-chain conditional random field.

Documents are labelled as a whole. Word stems that turn up in toxic documents far more often than chance
allows label the single words of a bounded training sample; the field learns from those which words are
toxic next to which. Its marginals give each document a score and the places of the offending words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.llm.shared import string_lists

#: Most labelled documents that training reads, toxic and clean.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1500, 4000
STEMS = (3, 4, 5, 6, 7, 8, 9)
WINDOW, EPOCHS, RATE, DECAY = 9, 100, 0.3, 1e-5
SCORED = "doc_id long, score double, predicted int, spans string"
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def features(word: str) -> list[str]:
    """The word itself, lower-cased and without punctuation around it, and its stems (marked by a hyphen)."""
    word = EDGES.sub("", word.lower())
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)] if word else []


def feature_counts(texts: list[str]) -> Counter[str]:
    """In how many texts each feature occurs, or after how many different words if those are fewer.

    Copies of a text repeat its rare words after the same words, and so count once.
    """
    in_texts, after = Counter(), set()
    for text in texts:
        words = text.split()
        in_texts.update({f for word in set(words) for f in features(word)})
        after.update(zip(["", *words], words, strict=False))
    contexts = Counter(f for _, word in after for f in features(word))
    return Counter({f: min(n, contexts[f]) for f, n in in_texts.items() if n > 1})


def telling_features(toxic: list[str], clean: list[str]) -> set[str]:
    """Features that are in toxic documents so often that not one of all features would be by chance."""
    in_toxic, in_clean = feature_counts(toxic), feature_counts(clean)
    share = len(toxic) / max(1, len(toxic) + len(clean))
    least = math.log(max(2, len(in_toxic))) + 1
    found = set()
    for feature, n in in_toxic.items():
        total = n + in_clean[feature]
        ratio = n / total
        if ratio > max(0.8, share):
            surprise = ratio * math.log(ratio / share) + ((1 - ratio) * math.log((1 - ratio) / (1 - share)) if ratio < 1 else 0)
            if total * surprise > least:
                found.add(feature)
    return found


class SpanTagger:
    """A field over words with two states, clean and toxic.

    ``weights`` are the features' votes for toxic, ``bias`` is every word's, and ``links[i][j]`` is the
    weight of state j after state i. Words without a weighted feature are all alike, so the work
    for a run of them is one product with a precomputed power of their matrix.
    """

    def __init__(self, weights: dict[str, float], bias: float, links: np.ndarray) -> None:
        self.weights, self.bias = weights, bias
        self.links = np.exp(links - links.max())
        plain = self.links * np.array([1.0, math.exp(bias)])
        self.runs = [np.eye(2)]
        for _ in range(64):  # longer runs have forgotten where they began
            step = self.runs[-1] @ plain
            self.runs.append(step / step.sum())
        self.clean_words: set[str] = set()

    def vote(self, word: str) -> float | None:
        known = [self.weights[f] for f in features(word) if f in self.weights]
        return sum(known) if known else None

    def votes(self, words: list[str]) -> dict[str, float]:
        """The words of a text that have weighted features, with their votes."""
        found = {}
        for word in set(words) - self.clean_words:
            vote = self.vote(word)
            if vote is not None:
                found[word] = vote
            elif len(word) < 40:
                self.clean_words.add(word)
        if len(self.clean_words) > 400_000:
            self.clean_words.clear()
        return found

    def marginals(self, places: list[int], votes: list[float], n_words: int) -> list[float]:
        """The probability that each of the given words is toxic, in a text of ``n_words``."""

        def run(n: int) -> np.ndarray:
            return self.runs[min(n, 64)]

        steps = [self.links * np.array([1.0, math.exp(min(50.0, self.bias + vote))]) for vote in votes]
        forward, state = [], np.array([1.0, 0.0])
        for k, place in enumerate(places):
            state = state @ run(place - (places[k - 1] + 1 if k else 0)) @ steps[k]
            state /= state.sum()
            forward.append(state)
        result, state = [0.0] * len(places), run(n_words - places[-1] - 1) @ np.ones(2)
        for k in range(len(places) - 1, -1, -1):
            both = forward[k] * state
            result[k] = float(both[1] / both.sum())
            state = steps[k] @ state
            if k:
                state = run(places[k] - places[k - 1] - 1) @ state
            state /= state.sum()
        return result

    def score(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The probability that the text holds a toxic word, and the character offsets of toxic passages."""
        words = text.split()
        votes = self.votes(words)
        if not votes:
            return 0.0, []
        places = [i for i, word in enumerate(words) if word in votes]
        toxic = self.marginals(places, [votes[words[i]] for i in places], len(words))
        spans: list[tuple[int, int]] = []
        if max(toxic) >= 0.5:
            offending = {i for i, p in zip(places, toxic, strict=True) if p >= 0.5}
            for i, match in enumerate(re.finditer(r"\S+", text)):
                if i in offending:
                    if i - 1 in offending:
                        spans[-1] = (spans[-1][0], match.end())
                    else:
                        spans.append(match.span())
        return 1 - math.prod(1 - p for p in toxic), spans


def train(toxic: list[str], clean: list[str]) -> SpanTagger:
    """Fit the field by gradient ascent on windows of words around telling words and in the middle of each text."""
    telling = telling_features(toxic, clean)
    names = ["", *sorted(telling)]
    number = {name: i for i, name in enumerate(names)}
    width = len(STEMS) + 1
    inputs, labels = [], []

    def window(words: list[str], middle: int, toxic: bool) -> None:
        rows = np.zeros((WINDOW, width), np.int32)
        for k, word in enumerate(words[max(0, middle - WINDOW // 2) :][:WINDOW]):
            for slot, feature in enumerate(features(word)):
                rows[k, slot] = number.get(feature, 0)
        inputs.append(rows)
        labels.append(rows.any(axis=1).astype(int) * toxic)

    for texts, is_toxic in ((toxic, True), (clean, False)):
        for text in texts:
            words = text.split()
            for word in sorted(word for word in set(words) if telling.intersection(features(word))):
                window(words, words.index(word), is_toxic)
            window(words, len(words) // 2, is_toxic)
    if not inputs:
        return SpanTagger({}, -9.0, np.zeros((2, 2)))
    x, y = np.stack(inputs), np.stack(labels)
    parameters = [np.zeros(len(names)), np.zeros(1), np.zeros((2, 2))]
    moments = [np.zeros_like(p) for p in parameters]
    for _ in range(EPOCHS):
        for p, m, g in zip(parameters, moments, _gradient(x, y, *parameters), strict=True):
            m += g * g
            p += RATE * (g - DECAY * p) / (np.sqrt(m) + 1e-9)
            np.clip(p, -9, 9, out=p)
    weights, bias, links = parameters
    return SpanTagger({name: float(w) for name, w in zip(names[1:], weights[1:], strict=True)}, float(bias[0]), links)


def _gradient(x: np.ndarray, y: np.ndarray, weights: np.ndarray, bias: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The likelihood's gradient: what the labels show less what the field expects."""
    n, length = y.shape
    votes = np.where(x > 0, weights[x], 0).sum(axis=2) + bias
    scores = np.stack([np.zeros_like(votes), np.clip(votes, -30, 30)], axis=2)
    factor, matrix = np.exp(scores), np.exp(links)
    forward, backward = np.ones((length, n, 2)), np.ones((length, n, 2))
    forward[0] = factor[:, 0]
    for t in range(1, length):
        forward[t] = forward[t - 1] @ matrix * factor[:, t]
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
        backward[-t - 1] = (backward[-t] * factor[:, -t]) @ matrix.T
        backward[-t - 1] /= backward[-t - 1].sum(axis=1, keepdims=True)
    both = forward * backward
    surplus = y.T - both[..., 1] / both.sum(axis=2)
    pairs = forward[:-1, :, :, None] * matrix * (factor.transpose(1, 0, 2)[1:] * backward[1:])[:, :, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    seen = np.array([[((y[:, :-1] == i) & (y[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    by_feature = np.bincount(x.transpose(1, 0, 2).ravel(), np.repeat(surplus.ravel(), x.shape[2]), len(weights))
    by_feature[0] = 0
    return by_feature / n, np.array([surplus.sum() / n]), (seen - pairs.sum(axis=(0, 1))) / n


def train_on_labels(docs: DataFrame, labels: DataFrame) -> SpanTagger:
    """Fit the field to a sample of ``labels (doc_id, toxic)``: the first documents of either class by a hash of their id."""
    chosen = None
    for toxic, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        part = labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").toArrow().to_pylist()
    split = [[row["text"] or "" for row in texts if row["toxic"] == toxic] for toxic in (1, 0)]
    return train(*split)


def score_documents(spark: SparkSession, docs: DataFrame, tagger: SpanTagger, threshold: float = 0.3) -> DataFrame:
    """Score every whole text: ``doc_id, score, predicted, spans``.

    ``predicted`` is 1 from ``threshold`` on; ``spans`` lists the toxic passages as start:end in
    characters, end exclusive. Null and empty texts score 0. Repeated rows are scored each; an empty
    table gives an empty result; columns other than the id and the text are ignored.
    """
    model = spark.sparkContext.broadcast((tagger.weights, tagger.bias, np.log(tagger.links)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = SpanTagger(*model.value)
        for part, texts in string_lists(batches, "text"):
            scored = list(map(field.score, texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0),
                "score": pa.array([s for s, _ in scored], pa.float64()),
                "predicted": pa.array([int(s >= threshold) for s, _ in scored], pa.int32()),
                "spans": pa.array([",".join(f"{a}:{b}" for a, b in spans) for _, spans in scored], pa.string()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, SCORED)


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that don't score as toxic, columns unchanged; rows without an id stay."""
    toxic = score_documents(spark, docs, train_on_labels(docs, labels)).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
