"""Generic relational steps: projections, filters, derived columns, groupings, joins.

These are the building blocks of configured batch jobs. Each step is a pure
``DataFrame -> DataFrame`` function, so a job is a chain of ``df.transform``
calls that Catalyst optimizes as one plan (filters pushed into the scan, unused
columns pruned), followed by one write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.functions.numeric import exact_mean

JOIN_KINDS = ("inner", "left", "right", "full", "left_semi", "left_anti", "cross")

AGGREGATES: dict[str, Callable[[str], Column]] = {
    "sum": lambda c: F.sum(c),
    "avg": lambda c: exact_mean(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def select(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.select(*columns)


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows meeting a Spark SQL predicate text or a Column."""
    return df.filter(F.expr(condition) if isinstance(condition, str) else condition)


def with_column(df: DataFrame, name: str, expression: str | Column) -> DataFrame:
    """Add or replace a column with any Spark SQL expression."""
    return df.withColumn(name, F.expr(expression) if isinstance(expression, str) else expression)


def group_by(df: DataFrame, columns: Sequence[str], aggregations: Sequence[Column]) -> DataFrame:
    return df.groupBy(*columns).agg(*aggregations)


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | None = None,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join on key columns (``on``) or on any Column condition, with a named kind."""
    if how not in JOIN_KINDS:
        raise ValueError(f"unknown join kind {how!r}; expected one of {JOIN_KINDS}")
    if how == "cross":
        return left.crossJoin(right)
    if (on is None) == (condition is None):
        raise ValueError("give exactly one of on= and condition=")
    return left.join(right, on if on is not None else condition, how)


def aggregate_measures(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Group by keys and apply named aggregates, naming outputs ``column_function``.

    Functions: sum, avg (exact mean as double), count (non-null), min, max. An
    unknown name is an error. With no keys the result is one row.
    """
    aggs = []
    for c, fns in measures.items():
        for fn in fns:
            if fn not in AGGREGATES:
                raise ValueError(f"unknown aggregate {fn!r} for column {c!r}")
            aggs.append(AGGREGATES[fn](c).alias(f"{c}_{fn}"))
    grouped = df.groupBy(*group_cols) if group_cols else df.groupBy()
    return grouped.agg(*aggs)


def join_kind_sizes(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row counts of every join kind of ``left`` and ``right`` on ``key`` equality.

    Both sides are first reduced to (key, rows) counts, so no join result is
    built: a key with a left rows and b right rows adds a*b matched rows; keys
    without a partner (and null keys, which never match) add unmatched rows; the
    cross join is the product of the two table sizes. One scan of each side.
    """
    lc = left.groupBy(key).agg(F.count(F.lit(1)).alias("a"))
    rc = right.groupBy(key).agg(F.count(F.lit(1)).alias("b"))
    both = lc.join(rc, lc[key] == rc[key], "full")
    a, b = F.coalesce(F.col("a"), F.lit(0)), F.coalesce(F.col("b"), F.lit(0))
    matched = (F.col("a").isNotNull()) & (F.col("b").isNotNull())
    s = both.agg(
        F.sum(F.when(matched, a * b).otherwise(0)).alias("inner_rows"),
        F.sum(F.when(matched, a).otherwise(0)).alias("semi_rows"),
        F.sum(F.when(~matched, a).otherwise(0)).alias("left_only"),
        F.sum(F.when(~matched, b).otherwise(0)).alias("right_only"),
        F.sum(a).alias("left_rows"),
        F.sum(b).alias("right_rows"),
    )
    zero = F.lit(0).cast("long")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), zero).cast("long")

    kinds = [
        ("inner", z("inner_rows"), zero, zero),
        ("left", z("inner_rows") + z("left_only"), z("left_only"), zero),
        ("right", z("inner_rows") + z("right_only"), zero, z("right_only")),
        ("full", z("inner_rows") + z("left_only") + z("right_only"), z("left_only"), z("right_only")),
        ("left_semi", z("semi_rows"), zero, zero),
        ("left_anti", z("left_only"), z("left_only"), zero),
        ("cross", z("left_rows") * z("right_rows"), zero, zero),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(h).alias("how"),
                n.alias("result_rows"),
                ul.alias("unmatched_left"),
                ur.alias("unmatched_right"),
            )
            for h, n, ul, ur in kinds
        ]
    )
    return s.select(F.explode(rows).alias("k")).select("k.*")
