"""Quality rules: cheap text statistics, then a likelihood ratio against trusted text.

A document first has to pass two plain rules (enough words, not mostly repeated
word windows). The verdict on the rest comes from two multinomial models over
hashed words and word pairs: one of trusted documents, one of the whole corpus.
A document's score is the log of how much likelier its n-grams are under the
trusted model, divided by their number, so that long and short documents compare.
Every document is then held against one fixed threshold; nothing is drawn at
random, so a rerun keeps the same documents.

The corpus model counts every document, the trusted model every trusted one. One in
``HELD_OUT`` trusted documents, by the hash of its id, is left out of the trusted model
and sets the threshold: ``SPREADS`` standard deviations below their mean score, so a
document is rejected only if it is far stranger than trusted text is.

Defined cases: a null or empty text has no words, fails the rules and is not kept;
its score is 0. Repeated rows get equal results, an empty table gives an empty
one. Without trusted documents no text can be told from trusted text, so only the
plain rules reject. Other columns of the documents do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm.batches import limit_batches, slices
from cropspark.sources.tables import read_table

FEATURES = 1 << 16
HELD_OUT = 4
SPREADS = 5.0

#: Bytes of text whose features a task holds at once.
SLICE_BYTES = 1 << 20

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
#: The characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\v\f\r"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = [*STATISTICS, "base_failed", "kept", "score"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrence included."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # Pairs are numbered anew before the third word joins, so that no product overflows.
    _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    repeated = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def text_statistics(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """The values of ``STATISTICS`` for one text and its words."""
    lines = [line for line in text.split("\n") if line.strip(SEPARATORS)]
    return (
        len(words),
        len(text) - sum(map(text.count, SEPARATORS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def hashed_ngrams(words: list[bytes]) -> np.ndarray:
    """Feature numbers of a text's words and word pairs."""
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    pair = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([single % np.uint64(FEATURES), (pair >> np.uint64(40)) % np.uint64(FEATURES)]).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each feature that a task has seen: its number and count."""
    counts = np.zeros(FEATURES, np.int64)
    for batch in chain.from_iterable(slices(batch, 0, SLICE_BYTES) for batch in batches):
        texts = [hashed_ngrams((text.as_py() or "").encode().split()) for text in batch.column(0)]
        counts += np.bincount(np.concatenate(texts), minlength=FEATURES)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["feature", "n"])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each feature occurs in a column of texts."""
    counted = texts.mapInArrow(_count_features, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = counted.toPandas()  # at most FEATURES rows
    counts = np.zeros(FEATURES)
    counts[found.feature] = found.n
    return counts


@dataclass(frozen=True)
class QualityModel:
    """Log ratios by feature and the score below which documents are rejected."""

    log_ratios: np.ndarray
    threshold: float

    def score(self, words: list[bytes]) -> float:
        """The mean log ratio of a text's n-grams; 0 without words."""
        return float(self.log_ratios[hashed_ngrams(words)].mean()) if words else 0.0


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [model.score((text.as_py() or "").encode().split()) for text in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(scores, pa.float64())], ["score"])


def trusted_texts(docs: DataFrame, trusted: DataFrame, chosen: Column) -> DataFrame:
    """The texts of the ``chosen`` rows of ``trusted`` (one row a doc_id).

    Texts are looked up in a hash table of the ids instead of sorted, and the same way at any
    size, so disk and memory grow in step with the documents.
    """
    return docs.select("doc_id", "text").join(trusted.where(chosen).hint("shuffle_hash"), "doc_id").select("text")


def fit(docs: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Count both models over ``docs`` (doc_id, text); ``trusted_ids`` has the doc_id of trusted ones."""
    limit_batches(docs.sparkSession)
    trusted = trusted_ids.select("doc_id").distinct().withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0)
    known = feature_counts(trusted_texts(docs, trusted, ~F.col("held_out")))
    if not known.any():
        return QualityModel(np.zeros(FEATURES), -np.inf)
    known, corpus = known + 1, feature_counts(docs.select("text")) + 1
    ratios = np.log(known / known.sum()) - np.log(corpus / corpus.sum())
    unlimited = QualityModel(ratios, -np.inf)
    scores = trusted_texts(docs, trusted, F.col("held_out")).mapInArrow(partial(_scores, model=unlimited), "score double")
    held_out, mean, spread = scores.agg(F.count("score"), F.mean("score"), F.stddev_pop("score")).first()
    # One score has no spread to set a threshold by.
    return QualityModel(ratios, -np.inf if held_out < 2 else mean - SPREADS * spread)


def _judge(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for value in batch.column(batch.schema.get_field_index("text")):
            text = value.as_py() or ""
            words = text.encode().split()
            found = text_statistics(text, words)
            failed = found[0] < MIN_WORDS or 100 * found[-1] > MAX_REPEATED_PERCENT * found[0]
            score = model.score(words)
            rows.append((*found, failed, not failed and score >= model.threshold, score))
        made = [pa.array(column) for column in zip(*rows)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *ADDED])


def judge(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the statistics, ``base_failed``, ``kept`` and ``score``, which replace columns of these names."""
    kept = docs.drop(*ADDED)
    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema]
    made = [*(f"{name} long" for name in STATISTICS), "base_failed boolean", "kept boolean", "score double"]
    return kept.mapInArrow(partial(_judge, model=model), ", ".join(columns + made))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass, with their own columns, also those named like one that ``judge`` adds."""
    own = {name: f"__own_{name}" for name in ADDED}
    judged = judge(docs.withColumnsRenamed(own), model).where("kept")
    return judged.select(*(F.col(own.get(name.lower(), name)).alias(name) for name in docs.columns))


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document of the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, fit(docs, trusted_ids(spark, tables_dir))).drop("text")
