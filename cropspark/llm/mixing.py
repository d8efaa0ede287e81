"""Mixing sources to target weights, with a splitting tree that fills output shards.

Targets: the mix has ``MIX_SHARE`` of the corpus's words. Each source gets a part by
its weight, but at most ``MAX_PASSES`` times its own size; what that leaves over is
shared again among the others.

Selection: every source's documents stand in a fixed pseudo-random order, end to end,
as one stream of words. The mix takes the stream up to the source's target, from its
start again where the target is larger than the source. Documents are never cut: the one
at which a source's budget ends is taken whole or left out, whichever comes nearer to the
target.

Shards: a source's taken words are cut into blocks. A tree splits the blocks among the
output shards: at each node a multivariate hypergeometric draw decides how many of each
source's blocks go left, exactly as if all blocks had been shuffled and dealt, so every
shard is a fair sample of the mix and no block is used twice. Within a source a keyed
permutation says which blocks those are, and documents are shuffled inside their shard.
A document belongs to the block in which it begins.

The driver holds one number for each source and shard; a shard has ``SHARD_WORDS``
words, about half a gigabyte of text. Documents themselves are only ever grouped in
small buckets of their hash order, so a source that has most of the corpus spreads over
as many tasks as it needs.

Defined cases: a null text has no words; documents without words take no part (taken 0).
A null source is a source of its own, last in order. Repeated rows are separate
documents. An empty table gives an empty mix. Other columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cropspark.session import work_dir
from cropspark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_PASSES = 2
BLOCK_WORDS = 100_000
SHARD_WORDS = 100_000_000
#: Parts in which a shard is stored, so that several tasks can shuffle and write it.
SLICES = 16
DOCUMENTS_PER_BUCKET = 2_000
SEED = 20_240_229


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """``total`` by weight, none above ``MAX_PASSES`` times its size; the excess is shared again."""
    targets = [0.0] * len(sizes)
    open_sources = set(range(len(sizes)))
    while open_sources:
        unit = max(0.0, total - sum(targets)) / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * unit > MAX_PASSES * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(MAX_PASSES * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        open_sources -= full
    return targets


def split_blocks(blocks: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """For each source (row) the number of its blocks in the first 0, 1, ... shards.

    Halves the shards again and again; each half's blocks are drawn from its parent's.
    """
    ends = np.zeros((len(blocks), shards + 1), np.int64)
    ends[:, shards] = blocks
    nodes = [(0, shards)]
    while nodes:
        first, last = nodes.pop()
        if last - first < 2:
            continue
        middle = (first + last) // 2
        here = ends[:, last] - ends[:, first]
        quota = int(here.sum()) * (middle - first) // (last - first)
        draw = np.random.default_rng([seed, first, last]).multivariate_hypergeometric(here, quota, method="marginals")
        ends[:, middle] = ends[:, first] + draw
        nodes += [(first, middle), (middle, last)]
    return ends[:, 1:]


@dataclass(frozen=True)
class MixPlan:
    """What the mix takes from each source, and where its documents stand in their streams.

    ``sources`` has number, source, source_size and target; ``bucket_starts`` the words
    before each bucket of a source's stream; ``shard_ends`` the result of ``split_blocks``.
    """

    sources: DataFrame
    bucket_starts: DataFrame
    buckets: int
    shard_ends: np.ndarray


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(buckets)).alias("__bucket")


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with the columns of their source; the broadcast table has one row for each source."""
    named = sources.withColumnRenamed("source", "__name")
    return docs.join(F.broadcast(named), docs["source"].eqNullSafe(named["__name"])).drop("__name")


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, shard_words: int = SHARD_WORDS) -> MixPlan:
    """Targets and shards for documents given as doc_id, source and size."""
    # One row for each source.
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = [row.words for row in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(totals))], MIX_SHARE * sum(sizes))
    sources = sized.sparkSession.createDataFrame(
        [(i, row.source, row.words, target) for i, (row, target) in enumerate(zip(totals, targets))],
        "__source int, source string, source_size long, target double",
    )
    blocks = [-(-round(target) // BLOCK_WORDS) for target in targets]
    buckets = max(1, sum(row.documents for row in totals) // DOCUMENTS_PER_BUCKET)
    in_bucket = _with_source(sized, sources).groupBy("__source", _bucket(buckets)).agg(F.sum("size").alias("__words"))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_bucket.select("__source", "__bucket", F.coalesce(F.sum("__words").over(before), F.lit(0)).alias("__bucket_start"))
    return MixPlan(sources, starts, buckets, split_blocks(blocks, max(1, round(sum(targets) / shard_words))))


def permuted(places: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a keyed pseudo-random permutation of 0 to ``count`` - 1 puts each place.

    A Feistel network permutes the next power of four; places that leave the range go
    through it again until they are back. No table of all places is needed.
    """
    half = max(1, (int(count - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([SEED, key]).integers(1, 1 << 62, 6, np.uint64)
    out, open_places = places.astype(np.uint64), np.arange(len(places))
    while len(open_places):
        left, right = out[open_places] >> np.uint64(half), out[open_places] & mask
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32) & mask)
        out[open_places] = left << np.uint64(half) | right
        open_places = open_places[out[open_places] >= count]
    return out.astype(np.int64)


def _shard_finder(shard_ends: np.ndarray):
    """A function from a source's number and a word's place in the mix to the shard that gets its block."""
    blocks = np.maximum(shard_ends[:, -1], 1)

    @F.pandas_udf("int")
    def shard(source: pd.Series, word: pd.Series) -> pd.Series:
        found = np.zeros(len(source), np.int32)
        for number in source.unique():
            rows = (source == number).to_numpy()
            places = np.minimum(word[rows].to_numpy() // BLOCK_WORDS, blocks[number] - 1)
            found[rows] = np.searchsorted(shard_ends[number], permuted(places, int(blocks[number]), int(number)), side="right")
        return pd.Series(found)

    return shard


def mix(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """``sized`` with source_size, target, taken, and ``parts``: the shard of each pass that takes the document."""
    added = ["source_size", "target", "taken", "parts"]
    given = sized.drop(*added)
    docs = _with_source(given.withColumn("__bucket", _bucket(plan.buckets)), plan.sources)
    docs = docs.join(plan.bucket_starts, ["__source", "__bucket"])
    stream = Window.partitionBy("__source", "__bucket").orderBy(F.xxhash64("doc_id", F.lit(SEED + 1)), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    docs = docs.withColumn("__start", F.col("__bucket_start") + before)
    find_shard = _shard_finder(plan.shard_ends)
    parts = []
    for number in range(MAX_PASSES):
        start = F.col("__start") + F.col("source_size") * number
        docs = docs.withColumn(f"__shard_{number}", find_shard("__source", start))
        # Taking a document is nearer to the target than leaving it when its middle lies before the target.
        wanted = (F.col("size") > 0) & (start + F.col("size") / 2 <= F.col("target"))
        parts.append(F.when(wanted, F.col(f"__shard_{number}")))
    docs = docs.withColumn("parts", F.array_compact(F.array(*parts)))
    return docs.withColumn("taken", F.size("parts") * F.col("size")).select(*given.columns, *added)


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, source and size of every document, stored so that texts are counted once."""
    path = work_dir(docs.sparkSession, "document-sizes")
    docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for every time a document is taken.

    Rows come shard by shard, in slices, shuffled within each slice.
    """
    plan = plan_mix(count_words(docs))
    packed = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("__row"))
    taken = mix(packed, plan).select("__row", F.posexplode("parts").alias("__pass", "__shard"))
    order = F.xxhash64("__row.doc_id", "__pass", F.lit(SEED + 2))
    dealt = taken.withColumn("__order", order).repartition("__shard", F.pmod("__order", F.lit(SLICES)))
    return dealt.sortWithinPartitions("__shard", "__order").select("__row.*")


def document_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix takes, and into which shards."""
    sized = count_words(read_table(spark, tables_dir, "documents"))
    return mix(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", "taken", F.col("parts").alias("shards"))
