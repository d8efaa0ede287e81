"""Collocations, vector codes and curve shards against brute force. All texts and vectors are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cropspark.llm import collocations, curve_shards, vector_codes
from cropspark.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, count long, size string"


def _documents(spark, texts, langs=("en",)):
    rows = [(i, text, langs[i % len(langs)], None if i % 3 else "web", 1, "big") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def leading_phrases(rows, top, least, longest):
    """The ranked phrases of (language, text) rows, found by counting every phrase."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            sizes[lang or "und"] += len(words)
            for length in range(1, longest + 1):
                counts[lang or "und"].update(words[i : i + length] for i in range(len(words) - length + 1))
    result = []
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if a >= least}
        inside = defaultdict(int)
        for phrase, a in frequent.items():
            for first, end in product(range(len(phrase)), range(1, len(phrase) + 1)):
                if 0 < end - first < len(phrase):
                    inside[phrase[first:end]] = max(inside[phrase[first:end]], a)
        scored = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and inside[phrase] < a:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((1000 * a * sizes[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("first_open", [10_000, 5])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, first_open):
    """Also where the search has to open more words than it did at first."""
    monkeypatch.setattr(collocations, "FIRST_OPEN", first_open)
    draw = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [None, "", " .,;\t ", "so so so so so so"]
    for _ in range(300):
        drawn = draw.choices(words, weights, k=draw.randint(1, 60))
        drawn.insert(0, draw.choice(["big red barn", "red barn", "New-York city hall", "a\tb  c", "x;y z"]))
        texts.append("".join(word + draw.choice([" ", " ", " ", "  ", ". ", "\n", " "]) for word in drawn))
    docs = _documents(spark, [*texts, *texts[:20]], ("en", None, "fr"))
    found = collocations.mine_collocations(docs, top=12, least_count=4, longest=4)
    expected = leading_phrases([(row.lang, row.text) for row in docs.collect()], 12, 4, 4)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) == 36


def test_collocations_of_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    expected = leading_phrases([(row.lang, row.text) for row in docs.select("lang", "text").collect()], 2_000, 100, 5)
    assert sorted(map(tuple, collocations.corpus_collocations(spark, sf_dir).collect())) == expected


def test_collocations_of_nothing(spark):
    assert collocations.mine_collocations(_documents(spark, [])).count() == 0
    assert collocations.mine_collocations(_documents(spark, [None, "one two", "one two"])).count() == 0


def plain_codes(vectors):
    """Codes, errors and codebooks of {id: integer vector}, comparing every part with every entry."""
    ids = sorted(vectors)
    width = len(vectors[ids[0]]) // 16
    parts = {i: [vectors[i][p * width : (p + 1) * width] for p in range(16)] for i in ids}
    books = [[parts[i][p] for i in ids[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for i in ids:
                members[nearest(parts[i][p], book)[1]].append(parts[i][p])
            books[p] = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else entry for n, entry in enumerate(book)]
    found = {i: [nearest(parts[i][p], books[p]) for p in range(16)] for i in ids}
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{n:02x}" for _, n in best), sum(d for d, _ in best)) for i, best in found.items()}, sha256(flat.encode()).hexdigest()


@pytest.mark.parametrize("rows,width", [(300, 48), (10, 16)])
def test_vector_codes_equal_comparing_all_entries(spark, tmp_path, rows, width):
    draw = np.random.default_rng(3)
    # Few different values, so that many entries are equally near.
    table = [(i, (draw.integers(-6, 7, width) / 64).tolist(), int(i % 3) or None, "x") for i in range(1, rows + 1)]
    table[5] = (6, table[4][1], 1, "x")
    odd = [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [0.1] * 5, 1, "x"), (-4, [None] * width, 1, "x"), (-5, [float("nan")] * width, 1, "x"), (-6, [float("inf")] * width, None, "x")]
    docs = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int, error string")
    docs.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = plain_codes({i: [int(np.floor(256 * x)) for x in vector] for i, vector, _, _ in table})
    by_label = Counter()
    for i, _, label, _ in table:
        by_label[label] += expected[i][1]
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {row.vec_id: (row.code, row.error) for row in found} == expected and len(found) == rows
    labels = {i: label for i, _, label, _ in table}
    assert all(row.label_error == by_label[labels[row.vec_id]] and row.codebooks_sha256 == digest for row in found)


def test_vector_codes_of_nothing(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).count() == 0


def test_curve_visits_neighbours(spark):
    cells = spark.range(512).select(*((F.shiftright("id", 3 * axis) % 8).alias(name) for axis, name in enumerate("xyz")))
    placed = cells.select("x", "y", "z", curve_index(cells).alias("place")).orderBy("place").collect()
    assert [row.place for row in placed] == list(range(512))
    for one, other in zip(placed, placed[1:]):
        assert sum(abs(a - b) for a, b in zip(one[:3], other[:3])) == 1


def curve_index(cells):
    return curve_shards.curve_index(cells.x, cells.y, cells.z, bits=3)


def test_shards_are_near_equal_and_complete(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(curve_shards, "BLOCK", 50)
    draw = random.Random(8)
    texts = ["copy of a line"] * 900 + ["".join(draw.choices("abc é\n", k=draw.randint(0, 400))) for _ in range(1_500)] + [None, ""]
    docs = _documents(spark, texts, ("en", "de", None))
    docs = docs.union(docs.where("doc_id in (3, 1000)"))
    found = curve_shards.shard_documents(docs).collect()
    size = {i: len((text or "").encode()) + 16 for i, text in enumerate(texts)}
    assert Counter(row.doc_id for row in found) == Counter([*range(len(texts)), 3, 1000])
    assert all(row.size == size[row.doc_id] and row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode()) for row in found)
    slots, sizes = defaultdict(list), Counter()
    for row in found:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert sorted(slots) == list(range(40))
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(size.values())

    # A shard holds a short range of each dimension, so most of them can be skipped.
    curve_shards.write_shards(docs, f"{tmp_path}/out", shards=20)
    written = spark.read.parquet(f"{tmp_path}/out")
    assert written.count() == docs.count()
    ranges = written.groupBy("shard").agg(F.min(F.octet_length("text")).alias("low"), F.max(F.octet_length("text")).alias("high"))
    assert ranges.where("low <= 300 and high >= 300").count() < 14


def test_shards_of_nothing(spark):
    assert curve_shards.shard_documents(_documents(spark, [])).count() == 0
