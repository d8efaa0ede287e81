"""Neighbouring rows in a long ordered sequence, computed in parallel chunks.

A window such as ``lag(y).over(partitionBy(crop).orderBy(year, id))`` sends a
whole group to one task. When one crop holds a large share of the rows that task
becomes the job. Here each group is cut into chunks that are contiguous in the
ordering (one year, and a range of ``chunk_width`` ids within it). Each chunk is
windowed on its own; the few rows a chunk needs from its neighbours (the last
``before`` rows of earlier chunks and the first ``after`` rows of later ones) are
taken from a small per-chunk summary and joined back on the chunk key, which is
the key the main rows are already partitioned by. The windowed rows are stored once
in the checkpoint folder, and both the summary and the result are read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropspark.session import checkpoint_root


def _null_safe_keys(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for possibly-null grouping columns.

    A null group is a group of its own in a window; plain equi-joins drop null
    keys. Each column becomes a (filled value, is-null flag) pair so that joins
    on the pair keep nulls and match the window's grouping exactly.
    """
    keys: list[str] = []
    for i, c in enumerate(cols):
        dtype = dict(df.dtypes)[c]
        filler = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        df = df.withColumn(f"_g{i}", F.coalesce(F.col(c), filler)).withColumn(
            f"_g{i}n", F.col(c).isNull()
        )
        keys += [f"_g{i}", f"_g{i}n"]
    return df, keys


def _split_hot_chunks(
    rows: DataFrame, keys: list[str], order: list[str], max_rows: int, fraction: float, seed: int
) -> DataFrame:
    """Add ``_sub``: a sub-chunk number that cuts chunks estimated above ``max_rows`` rows.

    A sample of the rows estimates each chunk's size; in every chunk that is too
    large, every k-th sampled ordering key becomes a boundary, and each row's
    sub-chunk is the number of boundaries at or below its key. Sub-chunks stay
    contiguous in the ordering, so the stitching at chunk edges is unchanged.
    Chunks that are not too large, and rows of chunks the sample missed, get 0.

    The cut points are kept before they are joined to the rows, so Spark knows
    their size when it picks the join; with no oversized chunk there is no join.
    """
    key = F.struct(*[F.col(c) for c in order])
    sample = rows.select(*keys, key.alias("_k")).sample(False, fraction, seed)
    per_chunk = Window.partitionBy(*keys)
    step = max(1, int(max_rows * fraction))
    marked = sample.withColumn("_n", F.count(F.lit(1)).over(per_chunk)).where(F.col("_n") > step)
    bounds = (
        marked.withColumn("_i", F.row_number().over(per_chunk.orderBy("_k")))
        .where(F.col("_i") % step == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_k")).alias("_bounds"))
        .persist()
    )
    if bounds.count() == 0:
        bounds.unpersist()
        return rows.withColumn("_sub", F.lit(0))
    with_bounds = rows.withColumn("_k", key).join(bounds, keys, "left")
    return with_bounds.withColumn(
        "_sub", F.coalesce(F.size(F.filter("_bounds", lambda b: b <= F.col("_k"))), F.lit(0))
    ).drop("_k", "_bounds")


def with_neighbours(
    df: DataFrame,
    group_cols: list[str],
    major_col: str,
    minor_col: str,
    value_col: str,
    before: int = 2,
    after: int = 1,
    chunk_width: int = 1 << 20,
    chunk_rows: int = 1 << 20,
    tie_cols: tuple[str, ...] = (),
    split_hot: bool = True,
    sample_fraction: float = 0.01,
) -> DataFrame:
    """Add ``_prev1.._prev{before}`` and ``_next1.._next{after}`` of ``value_col``.

    Rows are ordered by ``major_col`` then ``minor_col`` (then ``tie_cols``) within
    each ``group_cols`` group; ``minor_col`` must be integral. ``_prevK`` is the
    value K rows earlier and ``_nextK`` the value K rows later, null past the
    ends of the group. The result is the same as one window per group.

    With ``split_hot``, chunks that a sample shows to hold more than about
    ``chunk_rows`` rows (for instance many copies of one id) are cut further,
    using a per-row tiebreak so that even identical rows can be spread over
    several tasks.
    """
    df, gkeys = _null_safe_keys(df, group_cols)
    # Chunk keys are never null, so the join back keeps rows with a null year or
    # id; the flag sorts null years first, as the ordering does.
    chunk = ["_mn", "_m", "_chunk"]
    major_type = dict(df.dtypes)[major_col]
    rows = (
        df.withColumn("_mn", F.col(major_col).isNull())
        .withColumn("_m", F.coalesce(F.col(major_col), F.lit(0).cast(major_type)))
        .withColumn(
            "_chunk",
            F.coalesce(F.expr(f"`{minor_col}` div {int(chunk_width)}"), F.lit(-(2**63)).cast("bigint")),
        )
    )
    order_cols = [minor_col, *tie_cols]
    if split_hot:
        # A per-row tiebreak: rows equal in every ordering column are
        # interchangeable, so any fixed order among them gives the same values.
        rows = rows.withColumn("_u", F.monotonically_increasing_id())
        order_cols.append("_u")
        rows = _split_hot_chunks(rows, [*gkeys, *chunk], order_cols, chunk_rows, sample_fraction, seed=17)
        chunk = [*chunk, "_sub"]

    order = [F.col(c).asc_nulls_first() for c in order_cols]
    w = Window.partitionBy(*gkeys, *chunk).orderBy(*order)
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_cnt", F.count(F.lit(1)).over(w_all).cast("int")
    )
    for k in range(1, before + 1):
        rows = rows.withColumn(f"_lag{k}", F.lag(value_col, k).over(w))
    for k in range(1, after + 1):
        rows = rows.withColumn(f"_lead{k}", F.lead(value_col, k).over(w))

    checkpoint_root(df.sparkSession)
    rows = rows.checkpoint()

    # Per chunk: its first `after` and last `before` values, in order.
    edge = rows.filter((F.col("_rn") <= after) | (F.col("_rn") > F.col("_cnt") - before))
    summary = edge.groupBy(*gkeys, *chunk).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("_rn") <= after, F.struct("_rn", value_col)))
        ).alias("_head"),
        F.sort_array(
            F.collect_list(
                F.when(F.col("_rn") > F.col("_cnt") - before, F.struct("_rn", value_col))
            )
        ).alias("_tail"),
    )
    ws = Window.partitionBy(*gkeys).orderBy(F.col("_mn").desc(), *[F.col(c) for c in chunk[1:]])
    summary = summary.select(
        *gkeys,
        *chunk,
        # Values of the last `before` rows of all earlier chunks (each chunk has a
        # row, so the previous `before` chunks always suffice).
        F.flatten(
            F.collect_list(F.col("_tail")[value_col]).over(ws.rowsBetween(-before, -1))
        ).alias("_pt"),
        F.flatten(
            F.collect_list(F.col("_head")[value_col]).over(ws.rowsBetween(1, after))
        ).alias("_nh"),
    )
    out = rows.join(summary, on=[*gkeys, *chunk], how="inner")
    for k in range(1, before + 1):
        # Within the chunk when possible, else from the earlier chunks' tail.
        out = out.withColumn(
            f"_prev{k}",
            F.when(F.col("_rn") > k, F.col(f"_lag{k}")).otherwise(
                F.try_element_at("_pt", F.col("_rn") - F.lit(k + 1))
            ),
        )
    for k in range(1, after + 1):
        out = out.withColumn(
            f"_next{k}",
            F.when(F.col("_rn") + k <= F.col("_cnt"), F.col(f"_lead{k}")).otherwise(
                F.try_element_at("_nh", F.col("_rn") + F.lit(k) - F.col("_cnt"))
            ),
        )
    helper = [*gkeys, *chunk, "_rn", "_cnt", "_pt", "_nh", "_u"]
    helper += [f"_lag{k}" for k in range(1, before + 1)]
    helper += [f"_lead{k}" for k in range(1, after + 1)]
    return out.drop(*helper)
