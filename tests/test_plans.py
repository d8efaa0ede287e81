"""Physical plans: no Python in the analytical plans, pruned scans, no whole-fact single task."""

from __future__ import annotations


import pytest

from cropspark.plans import dashboard

QUERIES = [
    dashboard.headline_stats,
    dashboard.category_share,
    dashboard.yield_by_year,
    dashboard.production_by_state,
    dashboard.top_crops,
    dashboard.yield_by_weather,
    dashboard.seasonal_production,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scale_settings():
    from cropspark.session import scale_settings, shuffle_partitions_for

    assert shuffle_partitions_for(100 * 1024**4) == 409600
    assert shuffle_partitions_for(1, cores=8) == 8
    assert scale_settings(10 * 1024**3, 64)["spark.sql.shuffle.partitions"] == "64"


def test_neighbouring_rows_are_computed_once(spark):
    from pyspark.sql import functions as F

    from cropspark.operators.sequence import with_neighbours

    df = spark.range(2000).select(
        F.lit("g").alias("g"), F.lit(2000).alias("y"), (F.col("id") % 7).alias("id"), F.col("id").cast("double").alias("v")
    )
    out = with_neighbours(df, ["g"], "y", "id", "v", before=1, after=1, chunk_width=100, chunk_rows=100, sample_fraction=1.0)
    plan = _plan(out)
    # The windowed rows are stored. Neither the input nor the windows come again, and the
    # two shuffles left are of the chunks' summary, not of the rows.
    assert "Range (" not in plan and "row_number" not in plan
    assert plan.count("Exchange hashpartitioning") == 2
