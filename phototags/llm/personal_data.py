"""Personal data found by fixed patterns and by a semi-Markov conditional random field.

The patterns give certain finds but stop at the first doubt: a phone number followed by a card number is
neither. The field scores whole candidate spans in each run of figures and addresses, and picks the best
division of the run into spans and their kinds. It learns from the patterns' own finds in a sample, and
from those finds rewritten and put side by side.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phototags.llm.shared import string_lists

KINDS = ("email", "ip", "card", "phone")
#: Most pieces (runs of letters or figures, or single signs) in a span that the field may add.
LONGEST = 14
#: Most documents, and runs among them, that training reads.
SAMPLE_DOCS, SAMPLE_RUNS = 3000, 500
EPOCHS, RATE, DECAY = 120, 0.3, 1e-3
FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the first figure of a number: the same finds as without, in linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PIECE = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")
SIGN = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")

Span = tuple[str, int, int]


def luhn(figures: str) -> bool:
    """Whether a card number's check figure is right."""
    doubled = [int(c) * 2 for c in figures[-2::-2]]
    return (sum(map(int, figures[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def figures_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def certain_spans(text: str) -> list[Span]:
    """The patterns' finds, by kind and then by place."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text) if _is_address(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and 16 <= len(n := figures_of(m[0])) <= 19 and luhn(n)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(figures_of(m[0])) <= 15]
    return found


def runs(text: str) -> Iterator[tuple[int, int]]:
    """Neighbouring words that hold a figure or an @, as one stretch of text each."""
    start, end = None, 0  # end: of the last such word
    sign = SIGN.search(text)
    while sign:
        first = sign.start()
        while first > end and not text[first - 1].isspace():
            first -= 1
        space = SPACE.search(text, sign.end())
        stop = space.start() if space else len(text)
        if start is not None and first > end + 1:
            yield start, end
            start = None
        start, end = first if start is None else start, stop
        sign = SIGN.search(text, stop)
    if start is not None:
        yield start, end


FEATURES = (
    "any", "0 figures", "1-7 figures", "8-15 figures", "16-19 figures", "20+ figures", "plus first", "plus within", "letters", "one @", "more @",
    "dotted domain", "dots", "brackets match", "brackets don't", "blank within", "hyphen within", "four bytes", "check figure", "ends in a sign",
    "starts in a sign", "goes on before", "goes on after", "ends in four figures", "other signs", "long group",
)


def span_features(text: str, before: str, after: str) -> list[int]:
    """What holds for a whole span, given the characters around it."""
    figures = figures_of(text)
    n, ats = len(figures), text.count("@")
    groups = re.findall(r"[0-9]+", text)
    true = (
        True, n == 0, 1 <= n <= 7, 8 <= n <= 15, 16 <= n <= 19, n >= 20, text[0] == "+", "+" in text[1:], any(c.isalpha() for c in text), ats == 1, ats > 1,
        ats == 1 and DOMAIN.fullmatch(text, text.index("@")) is not None and text[0] != "@", "." in text,
        "(" in text and re.fullmatch(r"[^()]*\([^()]*\)[^()]*", text) is not None, ("(" in text or ")" in text) and re.fullmatch(r"[^()]*\([^()]*\)[^()]*", text) is None,
        " " in text, "-" in text, len(groups) == 4 and text.count(".") == 3 and len(text) == n + 3 and _is_address(text),
        16 <= n <= 19 and not re.search(r"[^0-9 -]", text) and luhn(figures), not text[-1].isalnum(), not text[0].isalnum() and text[0] not in "+(",
        before.isalnum() or before in ("+", "@", "=", '"'), after.isalnum() or after in ("@", '"'), len(groups[-1]) == 4 and len(groups) > 1 if groups else False,
        re.search(r"[^A-Za-z0-9 .@()+-]", text) is not None, any(len(g) > 4 for g in groups) and n < 16,
    )
    return [i for i, holds in enumerate(true) if holds]


def _pieces(text: str) -> list[int]:
    """Where the pieces of a run start, and where the last ends."""
    return [m.start() for m in PIECE.finditer(text)] + [len(text)]


class SpanField:
    """Scores every short stretch of pieces as each kind; a piece outside all spans scores 0."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights.tolist()  # by kind, then by feature

    def best_spans(self, text: str, before: str = "", after: str = "") -> list[Span]:
        """The division of a run with the highest total score, given the characters around it."""
        cuts = _pieces(text)
        best: list[tuple[float, int, str | None]] = [(0.0, 0, None)]
        for j in range(1, len(cuts)):
            choice = (best[j - 1][0], j - 1, None)
            for i in range(max(0, j - LONGEST), j):
                span = text[cuts[i] : cuts[j]]
                if span[0] == " " or span[-1] == " " or not SIGN.search(span):
                    continue
                features = span_features(span, text[cuts[i] - 1] if i else before, text[cuts[j]] if j < len(cuts) - 1 else after)
                for kind, weights in zip(KINDS, self.weights, strict=True):
                    score = best[i][0] + sum(weights[f] for f in features)
                    if score > choice[0]:
                        choice = (score, i, kind)
            best.append(choice)
        spans, j = [], len(cuts) - 1
        while j:
            _, i, kind = best[j]
            if kind:
                spans.append((kind, cuts[i], cuts[j]))
            j = i
        return spans[::-1]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The patterns' finds, and those together with what the field adds between them."""
        certain = certain_spans(text)
        taken = sorted((start, end) for _, start, end in certain)
        added, k = [], 0
        for start, end in runs(text):
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            gap, i = start, k
            while gap < end:  # only what lies between certain finds is in doubt
                stop = min(end, taken[i][0]) if i < len(taken) else end
                if gap < stop and SIGN.search(text, gap, stop):
                    around = text[gap - 1] if gap > start else "", text[stop] if stop < end else ""
                    added += [(kind, a + gap, b + gap) for kind, a, b in self.best_spans(text[gap:stop], *around)]
                if stop == end:
                    break
                gap, i = max(gap, taken[i][1]), i + 1
        return certain, sorted(certain + added, key=lambda span: (KINDS.index(span[0]), span[1]))


def _lessons(found: list[tuple[str, list[Span]]]) -> list[tuple[str, list[Span]]]:
    """The sampled runs, and their finds rewritten and put side by side, with the right spans."""
    draw = random.Random(7)
    examples = list(found)
    finds = [(kind, text[a:b]) for text, spans in found for kind, a, b in spans]
    for kind, text in list(finds):
        if kind == "phone":  # as people write them at home
            home = re.sub(r"^\+[0-9]{1,3}[ .-]?", "", text)
            if home[:1] in ("(", *"0123456789") and len(figures_of(home)) >= 8:
                finds.append((kind, home))
                finds.append((kind, re.sub(r"[^0-9]+", "-", home).strip("-")))
    for _ in range(len(found)):
        text, spans = "", []
        for kind, part in draw.sample(finds, min(len(finds), draw.choice((1, 2, 2, 3)))):
            text += " " if text else ""
            spans.append((kind, len(text), len(text) + len(part)))
            text += part
        if text:
            examples.append((text, spans))
    return examples


def train(texts: list[str]) -> SpanField:
    """Fit the field to the runs of a sample of texts by gradient ascent on the likelihood of their division."""
    found: dict[str, tuple[str, list[Span]]] = {}
    for text in texts:
        spans = None
        for start, end in runs(text):
            if end - start > 80:
                continue
            spans = certain_spans(text) if spans is None else spans
            inside = [(kind, a - start, b - start) for kind, a, b in spans if a >= start and b <= end]
            shape = re.sub(r"[a-z]+", "a", re.sub(r"[0-9]", "9", text[start:end])) + str(len(found) % 3)
            doubtful = len(figures_of(text[start:end])) > 19 and len(inside) < 2 or re.search(r"\+[0-9]", text[start:end]) and not inside
            if not doubtful and len(found) < SAMPLE_RUNS:
                found.setdefault(shape, (text[start:end], inside))
    lessons = [(text, spans, _pieces(text)) for text, spans in _lessons(list(found.values()))]
    weights = np.zeros((len(KINDS), len(FEATURES)))
    weights[:, 0] = -3
    if not lessons:
        return SpanField(weights)
    length = max(len(cuts) for *_, cuts in lessons)
    # x: features of the span of n + 1 pieces that ends with piece j; usable: whether there is one; y: whether it is a find
    x = np.zeros((len(lessons), length, LONGEST, len(FEATURES)), np.float32)
    usable, y = np.zeros(x.shape[:3], bool), np.zeros((*x.shape[:3], len(KINDS)), np.float32)
    for r, (text, spans, cuts) in enumerate(lessons):
        right = {(a, b): KINDS.index(kind) for kind, a, b in spans}
        for j in range(1, len(cuts)):
            for i in range(max(0, j - LONGEST), j):
                span = text[cuts[i] : cuts[j]]
                if span[0] != " " and span[-1] != " " and SIGN.search(span):
                    x[r, j, j - i - 1, span_features(span, text[cuts[i] - 1] if i else "", text[cuts[j]] if j < len(cuts) - 1 else "")] = 1
                    usable[r, j, j - i - 1] = True
                    if (cuts[i], cuts[j]) in right:
                        y[r, j, j - i - 1, right[cuts[i], cuts[j]]] = 1
    last = np.array([len(cuts) - 1 for *_, cuts in lessons])
    squares = np.zeros_like(weights)
    for _ in range(EPOCHS):
        surplus = y - _expected(np.where(usable[..., None], x @ weights.T.astype(np.float32), -np.inf).astype(float), last)
        gradient = np.einsum("rjnk,rjnf->kf", surplus, x, optimize=True) / len(lessons) - DECAY * weights
        squares += gradient**2
        weights += RATE * gradient / (np.sqrt(squares) + 1e-9)
    return SpanField(weights)


def _expected(scores: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The probability of each span and kind over all divisions of its run."""
    n, length, longest, _ = scores.shape
    total = np.logaddexp.reduce(scores, axis=3)
    forward, backward = np.full((n, length), -np.inf), np.full((n, length), -np.inf)
    forward[:, 0] = 0
    for j in range(1, length):
        ways = [forward[:, j - 1]] + [forward[:, j - k - 1] + total[:, j, k] for k in range(min(longest, j))]
        forward[:, j] = np.logaddexp.reduce(ways, axis=0)
    rows = np.arange(n)
    backward[rows, last] = 0
    for i in range(length - 2, -1, -1):
        ways = [backward[:, i], backward[:, i + 1]] + [backward[:, i + k + 1] + total[:, i + k + 1, k] for k in range(min(longest, length - 1 - i))]
        backward[:, i] = np.logaddexp.reduce(ways, axis=0)
    whole = forward[rows, last][:, None]
    result = np.zeros_like(scores)
    for j in range(1, length):
        for k in range(min(longest, j)):
            result[:, j, k] = np.exp(forward[:, [j - k - 1]] + scores[:, j, k] + backward[:, [j]] - whole)
    return result


def train_on_sample(docs: DataFrame) -> SpanField:
    """Fit the field to the first ``SAMPLE_DOCS`` documents with figures, by a hash of their id."""
    texts = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    return train([row["text"] for row in texts.join(F.broadcast(chosen), "doc_id").select("text").orderBy("text").toArrow().to_pylist()])


def find_personal_data(spark: SparkSession, docs: DataFrame, field: SpanField) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every whole text.

    Returns ``doc_id``, the number of finds by pattern of each kind (``n_email, n_ip, n_card, n_phone``),
    ``base_sha256`` (the digest of their list) and ``spans`` (theirs and the field's). A list has
    kind:start:end, in characters, by kind and then by start, joined by commas. Null texts count as empty
    and have no finds. Repeated rows are searched each; an empty table gives an empty result; other
    columns are ignored.
    """
    model = spark.sparkContext.broadcast(np.array(field.weights))

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanField(model.value)
        for part, texts in string_lists(batches, "text"):
            found = list(map(own.spans, texts))
            counts = {f"n_{kind}": pa.array([sum(span[0] == kind for span in certain) for certain, _ in found], pa.int64()) for kind in KINDS}
            yield pa.RecordBatch.from_pydict({"doc_id": part.column(0), **counts} | {
                "base_sha256": pa.array([hashlib.sha256(listed(certain).encode()).hexdigest() for certain, _ in found], pa.string()),
                "spans": pa.array([listed(spans) for _, spans in found], pa.string()),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(find, FOUND)
