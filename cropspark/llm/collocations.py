"""Phrases whose words belong together, per language, by best-first branch and bound.

A phrase of 2 to ``LONGEST`` words scores 1000 * a * n / (l * r): how often it occurs (a),
against how often its two parts (l, r) would meet by chance among n words. Its weakest cut
counts. A phrase that only ever occurs inside one longer phrase is left out.

A part occurs at least as often as the whole phrase, so no phrase that begins or ends with
a word found f times can score above 1000 * n / f. The search therefore opens the rarest
frequent words first. From an open word phrases grow word by word, and only where the
shorter phrase is frequent itself. Once a language has ``TOP`` surviving phrases, the last
one's score tells up to which f a word may still matter, ties included. Those words are
opened as well, and the result is settled.

Every text is turned into numbers once: the 64-bit hash of each word, 0 where a piece
ends. Each growth step reads these numbers in NumPy and sends one row for each batch and
distinct phrase to the shuffle; counts, cuts, scores and ranks are Spark joins and
aggregates. What tasks receive are bitmaps of ``BITS`` bits that mark open words and
frequent phrases. They let a few other phrases through, which the exact counts then
discard, and never hold one back.

Defined cases: null and empty texts have no words; a null language counts as ``und``. Rows
are counted as often as they occur. An empty table, and a language without a frequent
phrase, give no rows. Very long texts take memory in proportion to their length. Columns
other than the text and the language do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cropspark.llm.batches import slices
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

TOP = 2_000
LEAST_COUNT = 100
LONGEST = 5

#: Bits of a bitmap sent to every task (2 MB), and of the pieces in which Spark builds it.
BITS, PIECE = 1 << 24, 1 << 15
#: The rarest words of each language that the search opens first, and how much further it goes while phrases are missing.
FIRST_OPEN, FURTHER = 4 * TOP, 32

#: Bytes of texts or numbers that a task works on at once, if a single text is not longer.
SLICE = 1 << 21

#: Seed of Spark's own xxhash64, so that both sides give a word the same number.
SEED = 42
SPLIT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)

NUMBERED = "lang string, numbers binary, n_words long, spelled array<string>"
COUNTED = "lang string, phrase binary, count long"


class _Numbers(dict):
    """The number of each word, and 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh64_intdigest(word, SEED) if word else 0
        return value


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as numbers; the first row of a slice also has the spelling of words new in the batch."""
    for batch in batches:
        known, spelled = _Numbers(), 0
        for rows in slices(batch, 1, SLICE):
            numbers, sizes = [], []
            for text in rows.column(1):
                words: list[bytes] = []
                pieces = 0
                for piece in (text.as_py() or "").encode().translate(SPLIT).split(b"\n"):
                    found = piece.split()
                    if found:
                        words += found
                        words.append(b"")
                        pieces += 1
                numbers.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)).tobytes())
                sizes.append(len(words) - pieces)
            new = [word.decode() for word in islice(known, spelled, None) if word]
            spelled = len(known)
            columns = [rows.column(0), pa.array(numbers, pa.binary()), pa.array(sizes, pa.int64())]
            columns.append(pa.array([new, *[None] * (len(sizes) - 1)][: len(sizes)], pa.list_(pa.string())))
            yield pa.RecordBatch.from_arrays(columns, ["lang", "numbers", "n_words", "spelled"])


def _keys(numbers: np.ndarray, at: np.ndarray, size: int, lang: str) -> np.ndarray:
    """A hash of the language and the ``size`` words from each place on."""
    keys = np.full(len(at), xxh64_intdigest(lang), np.uint64)
    for step in range(size):
        keys = (keys ^ numbers[at + step]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    return keys


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys & np.uint64(BITS - 1)
    return (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _growing(numbers: np.ndarray, size: int, lang: str, marks: dict[str, np.ndarray]) -> np.ndarray:
    """Places where a phrase of ``size`` words may begin that this step has to count."""
    places = np.arange(len(numbers))
    if size == 1:
        return places[numbers != 0]
    words = _keys(numbers, places, 1, lang)
    frequent, opened, done = (_marked(marks[name], words) & (numbers != 0) for name in ("frequent", "open", "done"))
    at = places[: max(0, len(numbers) - size + 1)]
    ends = at + size - 1
    at = at[(opened[at] | opened[ends]) & ~(done[at] | done[ends])]
    for step in range(size):
        at = at[frequent[at + step]]
    # An open word's shorter phrases have been counted, so theirs must be frequent.
    at = at[~opened[at] | _marked(marks["shorter"], _keys(numbers, at, size - 1, lang))]
    return at[~opened[at + size - 1] | _marked(marks["shorter"], _keys(numbers, at + 1, size - 1, lang))]


def _count_phrases(batches: Iterator[pa.RecordBatch], size: int, marks: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for rows in chain.from_iterable(slices(batch, 1, SLICE) for batch in batches):
        langs = np.array(rows.column(0).to_pylist(), object)
        for lang in set(langs):
            texts = rows.column(1).take(pa.array(np.flatnonzero(langs == lang)))
            numbers = np.concatenate([np.frombuffer(text.as_buffer(), np.uint64) for text in texts])
            at = _growing(numbers, size, lang, marks)
            keys, first, counts = np.unique(_keys(numbers, at, size, lang), return_index=True, return_counts=True)
            # Big-endian, as Spark writes the hexadecimal digits of a number.
            phrases = numbers[at[first][:, None] + np.arange(size)].astype(">u8")
            phrases = pa.Array.from_buffers(pa.binary(8 * size), len(keys), [None, pa.py_buffer(phrases.tobytes())])
            columns = [pa.repeat(lang, len(keys)), phrases.cast(pa.binary()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "count"])


def _phrase_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of phrases of one size."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            phrases = batch.column(1).take(pa.array(np.flatnonzero(langs == lang))).to_pylist()
            numbers = np.frombuffer(b"".join(phrases), ">u8").astype(np.uint64)
            size = len(phrases[0]) // 8
            yield pa.RecordBatch.from_arrays([pa.array(_keys(numbers, np.arange(0, len(numbers), size), size, lang).view(np.int64))], ["key"])


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of ``BITS`` bits with the keys of phrases of one size marked."""
    rows = phrases.select("lang", "phrase").mapInArrow(_phrase_keys, "key long")
    place = F.pmod("key", F.lit(BITS)) + 1
    pieces = rows.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((BITS // PIECE, PIECE // 8), np.uint8)
    for row in pieces.collect():
        bitmap[row.piece - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _part(first: Column | int, words: Column) -> Column:
    """``words`` words of a phrase, from the word at 0-based place ``first`` on."""
    return F.col("phrase").substr(F.lit(first) * 8 + 1 if isinstance(first, int) else first * 8 + 1, words * 8)


class _Search:
    """Numbered texts and phrase counts of one search, stored under ``path``."""

    def __init__(self, docs: DataFrame, least_count: int, longest: int):
        self.spark, self.least_count, self.longest = docs.sparkSession, least_count, longest
        self.path = work_dir(self.spark, "collocations")
        texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
        self.numbered = self._stored(texts.mapInArrow(_number_words, NUMBERED), "numbered")
        self.waves = 0
        self.marks: dict[str, np.ndarray] = {}
        self._count(1)
        self.words = self.phrases(1)
        self.marks = {"frequent": _bitmap(self.words), "open": np.zeros(BITS // 8, np.uint8)}

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")

    def phrases(self, *sizes: int) -> DataFrame:
        return self.spark.read.schema(COUNTED).parquet(*(f"{self.path}/phrases-{size}/*" for size in sizes))

    def _count(self, size: int) -> None:
        found = self.numbered.select("lang", "numbers").mapInArrow(partial(_count_phrases, size=size, marks=self.marks), COUNTED)
        found = found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        self._stored(found.where(F.col("count") >= self.least_count), f"phrases-{size}/{self.waves}")

    def open_words(self, words: DataFrame) -> None:
        """Count every frequent phrase that begins or ends with one of ``words``, unless it has been counted."""
        self.waves += 1
        self.marks["done"], self.marks["open"] = self.marks["open"], _bitmap(words)
        for size in range(2, self.longest + 1):
            self.marks["shorter"] = _bitmap(self.phrases(size - 1))
            self._count(size)

    def survivors(self, langs: DataFrame) -> DataFrame:
        """Score, cut and counts of the phrases between open words that no longer phrase stands for."""
        counts = self.phrases(*range(1, self.longest + 1))
        longer = self.phrases(*range(2, self.longest + 1)).withColumn("words", F.octet_length("phrase") / 8)
        words = F.col("words").cast("int")
        cuts = longer.select("*", F.explode(F.sequence(F.lit(1), words - 1)).alias("cut"))
        cuts = cuts.withColumns({"left": _part(0, F.col("cut")), "right": _part(F.col("cut"), words - F.col("cut"))})
        for side in ("left", "right"):
            cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])), ["lang", side])
        a, n, l, r = (F.col(name).cast("decimal(19,0)") for name in ("count", "n", "l", "r"))
        cuts = cuts.join(langs, "lang").withColumns({"chance": l * r, "thousandfold": F.lit(1000).cast("decimal(4,0)") * (a * n)})
        weakest = F.min(F.struct(F.expr("thousandfold div chance").alias("score"), "cut", "l", "r")).alias("weakest")
        ends = F.greatest(F.max(F.when(F.col("cut") == 1, F.col("l"))), F.max(F.when(F.col("cut") == words - 1, F.col("r"))))
        scored = cuts.groupBy("lang", "phrase").agg(
            F.first("count").alias("a"), F.first("n").alias("n"), F.first("ceiling").alias("ceiling"), weakest,
            ends.alias("end"), F.count("*").alias("cuts"), F.first("words").alias("words"),
        )
        # A phrase with an end that is not open may lack the counts of some parts.
        scored = scored.where("end <= ceiling and cuts = words - 1")
        parts = F.explode(F.array(_part(0, words - 1), _part(1, words - 1))).alias("phrase")
        around = longer.where("words > 2").select("lang", parts, "count").groupBy("lang", "phrase").agg(F.max("count").alias("around"))
        scored = scored.join(around, ["lang", "phrase"], "left").where("around is null or around < a")
        return scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")

    def spelled(self, found: DataFrame) -> DataFrame:
        """``found`` with each phrase as text."""
        # Stored, so that Spark knows how few words are needed before it looks for them.
        found = self._stored(found, "leading")
        places = F.explode(F.sequence(F.lit(0), (F.octet_length("phrase") / 8).cast("int") - 1)).alias("place")
        each = found.select("phrase", places).distinct().withColumn("number", _part(F.col("place"), F.lit(1)))
        each = self._stored(each, "leading-words")
        words = self.numbered.where("spelled is not null").select(F.explode("spelled").alias("word"))
        words = words.withColumn("number", F.unhex(F.lpad(F.hex(F.xxhash64("word")), 16, "0")))
        words = words.join(each.select("number"), "number", "left_semi").distinct()
        in_order = F.array_sort(F.collect_list(F.struct("place", "word")))
        texts = each.join(words, "number").groupBy("phrase").agg(F.array_join(in_order["word"], " ").alias("text"))
        return found.join(texts, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def mine_collocations(docs: DataFrame, top: int = TOP, least_count: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score."""
    search = _Search(docs, least_count, longest)
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    rarest = F.row_number().over(Window.partitionBy("lang").orderBy("count"))
    start = search.words.withColumn("place", rarest).where(F.col("place") <= max(FIRST_OPEN, top)).groupBy("lang").agg(F.max("count").alias("ceiling"))
    most = search.words.groupBy("lang").agg(F.max("count").alias("most"))
    langs = search.numbered.groupBy("lang").agg(F.sum("n_words").alias("n")).join(start, "lang").join(most, "lang")
    while True:
        langs = search._stored(langs, f"langs/{search.waves}")
        search.open_words(search.words.join(langs, "lang").where("count <= ceiling"))
        found = search._stored(search.survivors(langs.select("lang", "n", "ceiling")), f"survivors/{search.waves}")
        last = found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= top)
        last = last.where(F.col("place") == top).select("lang", F.greatest("score", F.lit(1)).alias("last"))
        within = F.coalesce(F.expr("1000 * cast(n as decimal(19,0)) div last"), F.col("ceiling") * FURTHER)
        wanted = langs.join(last, "lang", "left").select("lang", "n", F.greatest("ceiling", F.least("most", within)).alias("next"), "most", "ceiling")
        if not wanted.where("next > ceiling").count():
            break
        langs = wanted.select("lang", "n", F.col("next").alias("ceiling"), "most")
    # Phrases that tie with the last one are told apart by their text.
    leading = found.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = search.spelled(leading).withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of every language in the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
