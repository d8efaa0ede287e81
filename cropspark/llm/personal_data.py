"""Personal data: exact patterns, made consistent in each document by a skip-chain CRF.

Email addresses, IP addresses, card and phone numbers in full form are found by pattern
and checked (address parts, check digits, numbers of digits). Shorter or damaged mentions
of the same data are found by a conditional random field over the tokens that hold a
digit or an at sign. Each token's label depends on its shape and on its neighbours, and,
over any distance, on tokens that repeat it or share its last digits: a number that is a
phone number in one place is one everywhere in the document. Repeats are linked one to
the next, not all with all. Beliefs are passed along these links, loops included, until
they settle; a token is reported when its label has at least the chance ``CERTAINTY``.

The field is trained piece by piece on at most ``TRAINING_DOCUMENTS`` documents, the
patterns' own finds being the labels: a softmax regression for the shapes, and the labels'
joint counts for either kind of link.

Positions are code points, the end exclusive. Defined cases: null and empty texts have no
personal data. Repeated rows get equal results, an empty table gives an empty one; without
training texts only the patterns report. Other columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Labels of tokens: 0 is none, then the kinds.
LABELS = len(KINDS) + 1

TRAINING_DOCUMENTS = 2_000
CERTAINTY = 0.9
ROUNDS = 12

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
MARKED = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
PUNCTUATION = ".,;:!?()[]{}<>\"'*%$#&|"

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from their domains backwards, which takes linear time on long words too."""
    floor = 0
    for domain in DOMAIN.finditer(text):
        before = text[floor : domain.start()]
        start = floor + len(before.rstrip(LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
            floor = domain.end()
        else:
            floor = domain.start() + 1


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, kind, end) of personal data in full form, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if not MARKED.search(text):
        return found
    for match in IP_ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD_NUMBER.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE_NUMBER.finditer(text):
            if 10 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


@dataclass(frozen=True)
class TokenGraph:
    """Tokens with a digit or at sign, their shapes, known labels, and links (near, repeated)."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    known: np.ndarray
    near: np.ndarray
    repeated: np.ndarray


def _shape(token: str, digits: str) -> list[bool]:
    n = len(digits)
    return [
        True, "@" in token, "." in token, "-" in token, token.startswith("+"), token[:1].isalpha(), token[-1:].isalpha(),
        n < 3, 3 <= n < 7, 7 <= n < 10, 10 <= n < 14, 14 <= n < 20, n >= 20, n == len(token),
        14 <= n < 20 and passes_luhn(digits), token.count(".") == 3 and n + 3 == len(token),
    ]


def token_graph(text: str, base: list[Span]) -> TokenGraph:
    spans, shapes, known, near, repeated = [], [], [], [], []
    last_with: dict[str, int] = {}
    ahead = 0
    for match in TOKEN.finditer(text):
        token = match[0].strip(PUNCTUATION)
        if not MARKED.search(token):
            continue
        start = match.start() + match[0].index(token)
        end, number = start + len(token), len(spans)
        while ahead < len(base) and base[ahead][2] <= start:
            ahead += 1
        covering = [kind for first, kind, last in base[ahead : ahead + len(KINDS)] if first < end and start < last]
        digits = NOT_DIGITS.sub("", token)
        if spans and start - spans[-1][1] <= 3:
            near.append((number - 1, number))
        same = digits[-7:] if len(digits) >= 7 else token.lower() if len(token) >= 7 else None
        if same is not None:
            if same in last_with:
                repeated.append((last_with[same], number))
            last_with[same] = number
        spans.append((start, end))
        shapes.append(_shape(token, digits))
        known.append(covering[0] + 1 if covering else 0)
    pairs = lambda links: np.array(links, np.int64).reshape(-1, 2)
    return TokenGraph(spans, np.array(shapes, float), np.array(known, np.int64), pairs(near), pairs(repeated))


def _settled(scores: np.ndarray, links: np.ndarray, affinities: np.ndarray) -> np.ndarray:
    """Chances of each token's labels after loopy belief propagation.

    ``affinities`` has, for each link, the log potential of every pair of labels.
    """
    sender = np.concatenate([links[:, 0], links[:, 1]])
    receiver = np.concatenate([links[:, 1], links[:, 0]])
    potentials = np.concatenate([affinities, affinities.transpose(0, 2, 1)])
    half = len(links)
    reverse = np.concatenate([np.arange(half) + half, np.arange(half)])
    messages = np.zeros((2 * half, LABELS))
    for _ in range(ROUNDS):
        beliefs = scores.copy()
        np.add.at(beliefs, receiver, messages)
        outgoing = (beliefs[sender] - messages[reverse])[:, :, None] + potentials
        updated = np.logaddexp.reduce(outgoing, axis=1)
        updated -= np.logaddexp.reduce(updated, axis=1, keepdims=True)
        messages = (messages + updated) / 2  # damping lets loops settle
    beliefs = scores.copy()
    np.add.at(beliefs, receiver, messages)
    return np.exp(beliefs - np.logaddexp.reduce(beliefs, axis=1, keepdims=True))


@dataclass(frozen=True)
class LabelField:
    """Weights of shapes by label, and log potentials of linked labels."""

    shapes: np.ndarray
    near: np.ndarray
    repeated: np.ndarray

    def further_spans(self, text: str, base: list[Span]) -> list[Span]:
        """Spans of tokens that the patterns missed."""
        graph = token_graph(text, base)
        if not len(graph.repeated) or graph.known.all() or not graph.known.any():
            return []  # nothing known in the document that another mention could repeat
        scores = graph.shapes @ self.shapes
        certain = np.full((len(scores), LABELS), -30.0)
        certain[np.arange(len(scores)), graph.known] = 0.0
        scores = np.where(graph.known[:, None] > 0, certain, scores)
        links = np.concatenate([graph.near, graph.repeated])
        affinities = np.concatenate([np.tile(self.near, (len(graph.near), 1, 1)), np.tile(self.repeated, (len(graph.repeated), 1, 1))])
        chances = _settled(scores, links, affinities)
        labels = np.where(graph.known > 0, 0, chances.argmax(axis=1))
        sure = chances.max(axis=1) >= CERTAINTY
        return [(*graph.spans[i][:1], int(labels[i]) - 1, graph.spans[i][1]) for i in np.flatnonzero((labels > 0) & sure)]


def _affinity(pairs: np.ndarray) -> np.ndarray:
    """Log of how much more often two labels are linked than by chance; equal labels have a head start."""
    counts = np.full((LABELS, LABELS), 0.1) + np.eye(LABELS) * 2
    np.add.at(counts, (pairs[:, 0], pairs[:, 1]), 0.5)
    np.add.at(counts, (pairs[:, 1], pairs[:, 0]), 0.5)
    shares = counts / counts.sum()
    return np.log(shares / np.outer(shares.sum(axis=1), shares.sum(axis=0)))


def learn(texts: list[str]) -> LabelField | None:
    """A field trained on what the patterns find in the texts."""
    graphs = [token_graph(text, pattern_spans(text)) for text in texts]
    graphs = [graph for graph in graphs if graph.spans]
    if not graphs:
        return None
    shapes, known = np.concatenate([g.shapes for g in graphs]), np.concatenate([g.known for g in graphs])
    wanted, weights = np.eye(LABELS)[known], np.zeros((shapes.shape[1], LABELS))
    for _ in range(300):
        scores = shapes @ weights
        chances = np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))
        weights += 0.5 * (shapes.T @ (wanted - chances) / len(shapes) - 0.001 * weights)
    linked = lambda name: np.concatenate([g.known[getattr(g, name)] for g in graphs])
    return LabelField(weights, _affinity(linked("near")), _affinity(linked("repeated")))


def learn_field(docs: DataFrame) -> LabelField | None:
    """A field from a bounded sample of the documents that hold a digit or an at sign."""
    marked = docs.where(F.col("text").rlike("[0-9@]"))
    ids = marked.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = marked.select("doc_id", "text").join(F.broadcast(ids), "doc_id").orderBy("doc_id").collect()
    return learn([row.text for row in rows])


def _span_rows(batches: Iterator[pa.RecordBatch], field: LabelField | None) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    for batch in batches:
        rows = []
        for value in batch.column(1):
            text = value.as_py() or ""
            base = pattern_spans(text)
            more = field.further_spans(text, base) if field and base else []
            spans = [(*span, True) for span in base] + [(*span, False) for span in more]
            rows.append([dict(zip(("start", "kind", "end", "by_pattern"), span)) for span in sorted(spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame, field: LabelField | None) -> DataFrame:
    """doc_id and sorted spans (start, kind, end, by_pattern) of every document; kind is a place in ``KINDS``."""
    schema = "doc_id long, spans array<struct<start:int,kind:int,end:int,by_pattern:boolean>>"
    return docs.select("doc_id", "text").mapInArrow(partial(_span_rows, field=field), schema)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_field(docs)).withColumn("base", F.filter("spans", lambda s: s["by_pattern"]))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
