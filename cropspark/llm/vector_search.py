"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees ``PIVOTS`` reference vectors, the
nearest first. The index holds one inverted file for each pivot: the pivot's place in
every row's order. Two vectors that see the pivots in nearly the same order are near each
other. So a query runs through the pivots' files, adds up how far each pivot's place is
from its place in the query's own order (the footrule distance), and takes the rows with
the smallest sums. These candidates, a share ``CANDIDATES`` of all rows, are ranked again
by their exact inner product, in double precision on the original vectors.

The index is cut into blocks of about ``BLOCK_ROWS`` rows by a hash of the id, queries
into packs of ``QUERY_ROWS``; every pack meets every block, and only each block's best
rows leave its task. Pivots are at most ``PIVOTS`` different vectors among the
``PIVOT_SAMPLE`` rows with the smallest hashes of their ids; all rows are indexed. Orders do not reflect length, so recall is high for
vectors of similar length, as embeddings are.

Defined cases: vectors that are null, empty, zero, hold a null or non-finite number or
have another than the most frequent length take no part, neither as query nor as candidate.
A query is never its own neighbour; equal scores rank by id. With fewer candidates than
``neighbours`` all are returned. An empty table or query set gives an empty result. Other
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cropspark.sources.tables import read_table

PIVOTS, PIVOT_SAMPLE = 128, 2_000
CANDIDATES = 0.3
#: Blocks with fewer candidates than this are ranked whole.
LEAST_CANDIDATES = 500
BLOCK_ROWS, QUERY_ROWS = 16_384, 4_096
NEIGHBOURS = 20
#: Every so many ids are queries.
QUERY_STEP = 20


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the vectors that can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
        .where(F.exists("embedding", lambda x: x != 0))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    )


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot (row) its place in every vector's order of pivots, the inverted files."""
    unit = pivots / np.linalg.norm(pivots, axis=1, keepdims=True)
    order = np.argsort(-(vectors @ unit.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def _matrix(rows: pa.Table | pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.asarray(rows["vec_id"].to_pylist(), np.int64)
    vectors = np.array(rows["embedding"].to_pylist(), np.float64).reshape(len(ids), width)
    order = np.argsort(ids, kind="stable")
    return ids[order], vectors[order]


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Which rows are among the first ``most`` of their equals."""
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    starts = np.flatnonzero(np.diff(same.ravel()[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    kept = np.zeros(len(order), bool)
    kept[order[place < most]] = True
    return kept


def _pack(rows: pa.Table, pivots: np.ndarray, most_copies: int | None = None) -> pa.Table:
    """One row with a block's ids, vectors and inverted files.

    Equal vectors rank by id, so with ``most_copies`` one above the wanted neighbours
    the others can never be among them, and do not crowd out other candidates.
    """
    ids, vectors = _matrix(rows, pivots.shape[1])
    if most_copies:
        kept = _first_copies(vectors, most_copies)
        ids, vectors = ids[kept], vectors[kept]
    packed = [ids.tobytes(), vectors.tobytes(), pivot_places(vectors, pivots).tobytes()]
    return pa.table({"block": rows["block"].slice(0, 1), **{n: pa.array([v], pa.binary()) for n, v in zip(("ids", "vectors", "places"), packed)}})


def _unpacked(row: dict, prefix: str, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    vectors = np.frombuffer(row[f"{prefix}vectors"], np.float64).reshape(len(ids), -1)
    return ids, vectors, np.frombuffer(row[f"{prefix}places"], np.int16).reshape(len(pivots), -1)


def _search(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for each query of each pack."""
    for batch in batches:
        for number in range(batch.num_rows):
            row = batch.slice(number, 1).to_pylist()[0]
            ids, vectors, places = _unpacked(row, "", pivots)
            query_ids, query_vectors, query_places = _unpacked(row, "query_", pivots)
            wanted = min(len(ids), max(LEAST_CANDIDATES, int(len(ids) * CANDIDATES)))
            found = []
            for query, vector, own in zip(query_ids, query_vectors, query_places.T):
                footrule = np.zeros(len(ids), np.int32)
                for posted, place in zip(places, own):
                    footrule += np.abs(posted - place)
                # Rows stand by id, so of equally distant ones the smallest ids are taken.
                chosen = np.sort(np.argsort(footrule, kind="stable")[:wanted])
                chosen = chosen[ids[chosen] != query]
                scores = (vectors[chosen] * vector).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:neighbours]
                found.append((np.full(len(best), query), ids[chosen[best]], scores[best]))
            columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest vectors; both tables as ``usable`` returns them."""
    lengths = vectors.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths.width if lengths else 1
    vectors = vectors.where(F.size("embedding") == width)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    # A vector that many rows share is one pivot.
    distinct = dict.fromkeys(tuple(row.embedding) for row in sample)
    pivots = np.array(list(distinct)[:PIVOTS]).reshape(-1, width)

    def packed(rows: DataFrame, size: int, most_copies: int | None) -> tuple[DataFrame, int]:
        fitting = rows.where(F.size("embedding") == width)
        blocks = -(-fitting.count() // size) or 1
        numbered = fitting.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
        schema = "block long, ids binary, vectors binary, places binary"
        return numbered.groupBy("block").applyInArrow(lambda block: _pack(block, pivots, most_copies), schema), blocks

    index, _ = packed(vectors, BLOCK_ROWS, neighbours + 1)
    asked, packs = packed(queries, QUERY_ROWS, None)
    asked = asked.select(F.col("block").alias("pack"), *(F.col(name).alias(f"query_{name}") for name in ("ids", "vectors", "places")))
    # Each block is sent to each pack of queries.
    met = index.withColumn("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long")))).join(asked, "pack")
    found = met.mapInArrow(partial(_search, pivots=pivots, neighbours=neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every one whose id is divisible by ``QUERY_STEP``."""
    vectors = usable(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
