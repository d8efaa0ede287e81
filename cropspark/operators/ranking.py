"""Exact ranks over sorted distinct values, computed without a single-task sort.

Exact medians, quartiles and sorted-position codes all need each value's rank
among a column's values. A global window (``Window.orderBy(value)``) would move
every value into one task. Instead the (column, value, weight) histogram is
range-partitioned by (column, value), each partition accumulates its own running
weight, and each partition's offset is the total weight of the partitions before
it. The offsets table has one row per (partition, group), small next to the
rows it is joined to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(hist: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Cumulative ranks of a histogram with columns ``name``, ``value`` (and weight).

    Returns ``name, value, weight, first, last, total``: the 0-based rank of the
    first and last copy of the value among the column's weighted values, and
    the column's total weight. Without ``weight_col`` every row weighs 1.
    """
    w = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    ranged = (
        hist.select("name", "value", w.cast("long").alias("weight"))
        .repartitionByRange("name", "value")
        .withColumn("pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "cum_local",
        F.sum("weight").over(
            Window.partitionBy("pid", "name")
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    parts = local.groupBy("pid", "name").agg(F.sum("weight").alias("part_weight"))
    earlier = Window.partitionBy("name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("pid").alias("_pid"),
        F.col("name").alias("_name"),
        F.coalesce(F.sum("part_weight").over(earlier), F.lit(0)).alias("offset"),
        F.sum("part_weight").over(Window.partitionBy("name")).alias("total"),
    )
    # Null-safe on the name: a null group is a group of its own. The offsets
    # have one row per (partition, group); with few groups Spark broadcasts
    # them, with many it shuffles only them, as the rows are already
    # partitioned by (partition, group).
    on = (F.col("pid") == F.col("_pid")) & F.col("name").eqNullSafe(F.col("_name"))
    cum = local.join(offsets, on).drop("_pid", "_name")
    last = F.col("offset") + F.col("cum_local") - 1
    return cum.select(
        "name",
        "value",
        "weight",
        (last - F.col("weight") + 1).alias("first"),
        last.alias("last"),
        "total",
    )


def long_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values of numeric columns as (name, value double) rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("kv")).select("kv.name", "kv.value").where(
        F.col("value").isNotNull()
    )


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact quantiles with linear interpolation between the closest ranks.

    For each column and probability p, with n non-null values sorted, the
    quantile sits at 0-based position k = p * (n - 1); a fractional k
    interpolates between its neighbours (the median of an even count is the
    mean of the two middle values). All-null columns give None. The columns are
    ranked together as groups of one long (column, value) table, and only one
    row per column reaches the driver.
    """
    if not cols:
        return {}
    rows = group_quantiles(long_numeric(df, cols), "name", "value", probs).collect()
    found = {r["name"]: [r[f"q{i}"] for i in range(len(probs))] for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in cols}


def _any(conds):
    acc = conds[0]
    for c in conds[1:]:
        acc = acc | c
    return acc


def sorted_positions(df: DataFrame, cols: list[str]) -> DataFrame:
    """Code table: 0-based position of each distinct value among its column's sorted values.

    Returns ``name, value, code``. Values are compared as text by code point.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols])
    distinct = df.select(F.explode(pairs).alias("kv")).select("kv.name", "kv.value").distinct()
    ranked = ranked_values(distinct)
    return ranked.select("name", "value", F.col("first").alias("code"))


def group_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, as a DataFrame.

    Same method as ``exact_quantiles`` with the group as the histogram's name,
    but the values at the wanted ranks are picked and interpolated by Spark, so
    any number of groups works and nothing passes through the driver. Returns
    ``group, q0, q1, ...`` for the probabilities in order; null groups are kept
    under a null key.
    """
    hist = (
        df.select(F.col(group).alias("name"), F.col(value).cast("double").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = ranked_values(hist, "n")

    def holds(rank):
        return (F.col("first") <= rank) & (rank <= F.col("last"))

    ks = [F.lit(p) * (F.col("total") - 1) for p in probs]
    picks = ranked.where(_any([holds(F.floor(k)) | holds(F.ceil(k)) for k in ks]))
    aggs = []
    for i, k in enumerate(ks):
        aggs += [
            F.max_by("value", holds(F.floor(k))).alias(f"a{i}"),
            F.max_by("value", holds(F.ceil(k))).alias(f"b{i}"),
            F.first(k - F.floor(k)).alias(f"f{i}"),
        ]
    q = picks.groupBy("name").agg(*aggs)
    out = q.select(
        "name",
        *[
            F.when(F.col(f"f{i}") == 0, F.col(f"a{i}"))
            .when(F.col(f"f{i}") == 0.5, (F.col(f"a{i}") + F.col(f"b{i}")) / 2)
            .otherwise(F.col(f"a{i}") + F.col(f"f{i}") * (F.col(f"b{i}") - F.col(f"a{i}")))
            .alias(f"q{i}")
            for i in range(len(probs))
        ],
    )
    return out.withColumnRenamed("name", group)
