"""Short codes for vectors: each of 16 parts is replaced by its nearest codebook entry.

Components are stored as integers in steps of 1/256. Each part has a codebook of at most
64 entries, first taken from the vectors with the smallest ids and then moved twice to the
middle of the parts assigned to them.

The nearest entry is found exactly without comparing all 64. For every component the
entries are sorted once, and each place in that order carries a 64-bit mask of the entries
before it. The distance to one entry gives a radius; two masks then give the entries whose
component lies within it, and the masks of all components are combined with AND. Only the
entries left can be as near, and only their distances are computed.

Only codebooks (at most 64 entries for a part) and sums for each entry reach the driver, so
memory does not grow with the table. Codes are stored before errors are added up by label.

Defined cases: a vector that is null or holds a null or non-finite component takes no part,
and neither does one whose length is not the most frequent (the larger one if two are).
Lengths that 16 does not divide are filled up with zeros. Stored components stay within
``LIMIT``, so that all sums are exact. Rows that share an id are all encoded. With fewer
than 64 vectors the codebooks are smaller. An empty table gives an empty result. Other
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.session import work_dir
from cropspark.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
STEPS = 256
LIMIT = 1 << 23
#: Vectors handled at once.
SLICE = 4_096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and label of the vectors that can be encoded."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.select("vec_id", "embedding", "label").where(finite & (F.size("embedding") > 0))
    length = whole.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("embedding") == (length.length if length else 0))


def integer_parts(vectors: pa.Array) -> np.ndarray:
    """Vectors (of one length) as integers: vector, part, component."""
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    values = np.clip(np.floor(values * STEPS), -LIMIT, LIMIT).astype(np.int64)
    missing = -values.shape[1] % PARTS
    return np.pad(values, ((0, 0), (0, missing))).reshape(len(values), PARTS, -1)


def _place_of(bits: np.ndarray) -> np.ndarray:
    """The place of the only bit that is set in each number."""
    return np.frexp(bits.astype(np.float64))[1].astype(np.int64) - 1


class SlicedBook:
    """One part's codebook (entry, component), with each component sorted and its prefix masks."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.uint64(1) << order.T.astype(np.uint64)
        self.before = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def _distances(self, parts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return ((parts - self.entries[chosen]) ** 2).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equally near ones, and its squared distance."""
        # Any entry gives a valid radius; one that is near in the widest component gives a small one.
        widest = int(np.argmax(self.sorted[:, -1] - self.sorted[:, 0]))
        place = np.minimum(np.searchsorted(self.sorted[widest], parts[:, widest]), len(self.entries) - 1)
        at_place = self.before[widest, 1:] ^ self.before[widest, :-1]
        guess = _place_of(at_place)[place]
        radius = np.ceil(np.sqrt(self._distances(parts, guess))).astype(np.int64)
        left = np.full(len(parts), 2**64 - 1, np.uint64)
        for component, (values, before) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(values, parts[:, component] - radius, "left")
            high = np.searchsorted(values, parts[:, component] + radius, "right")
            left &= before[high] & ~before[low]
        best = np.zeros(len(parts), np.int64)
        distance = np.full(len(parts), np.iinfo(np.int64).max)
        rows = np.arange(len(parts))
        while len(rows):
            lowest = left[rows] & (~left[rows] + np.uint64(1))
            entry = _place_of(lowest)
            found = self._distances(parts[rows], entry)
            nearer = found < distance[rows]
            best[rows[nearer]], distance[rows[nearer]] = entry[nearer], found[nearer]
            left[rows] ^= lowest
            rows = rows[left[rows] != 0]
        return best, distance


def assign(parts: np.ndarray, books: list[SlicedBook]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every vector's parts."""
    found = [book.nearest(parts[:, number]) for number, book in enumerate(books)]
    return np.stack([best for best, _ in found], axis=1), np.stack([distance for _, distance in found], axis=1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            rows = batch.slice(start, SLICE)
            yield rows, integer_parts(rows.column(rows.schema.get_field_index("embedding")))


def _add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's sums by part, entry and component, and how many parts each entry has."""
    books = [SlicedBook(entries) for entries in codebooks]
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for _, parts in _slices(batches):
        entries, _ = assign(parts, books)
        for number in range(PARTS):
            np.add.at(sums[number, :, :-1], entries[:, number], parts[:, number])
            sums[number, :, -1] += np.bincount(entries[:, number], minlength=codebooks.shape[1])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "total"])


def train_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``usable_vectors``; none of them if there are no vectors."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow()
    if not first.num_rows:
        return np.zeros((PARTS, 0, 0), np.int64)
    codebooks = integer_parts(first["embedding"].combine_chunks()).transpose(1, 0, 2)
    for _ in range(rounds):
        summed = vectors.select("embedding").mapInArrow(partial(_add_up, codebooks=codebooks), "place long, total long")
        summed = summed.groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        totals = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        totals[summed["place"]] = summed["total"]
        totals = totals.reshape(*codebooks.shape[:2], -1)
        counts = totals[:, :, -1:]
        codebooks = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    books = [SlicedBook(entries) for entries in codebooks]
    for rows, parts in _slices(batches):
        entries, distances = assign(parts, books)
        codes = [bytes(row).hex() for row in entries.astype(np.uint8)]
        columns = [rows.column(0), rows.column(2), pa.array(codes), pa.array(distances.sum(axis=1))]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits a part) and squared error of ``usable_vectors``."""
    kinds = dict(vectors.dtypes)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.mapInArrow(partial(_encode, codebooks=codebooks), schema)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, the error of its label, and a digest of the codebooks."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    codebooks, path = train_codebooks(vectors), work_dir(spark, "vector-codes")
    encode_vectors(vectors, codebooks).write.parquet(path)
    encoded = spark.read.parquet(path)
    labels = encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    return encoded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest)
