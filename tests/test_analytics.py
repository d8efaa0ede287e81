"""Star analytics and dashboard datasets against their SQL statements."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from cropspark.plans import dashboard
from cropspark.sources.tables import Star


FACT_SCHEMA = T.StructType(
    [
        T.StructField("yield_id", T.LongType()),
        T.StructField("crop_key", T.LongType()),
        T.StructField("region_key", T.LongType()),
        T.StructField("weather_key", T.LongType()),
        T.StructField("time_key", T.LongType()),
        T.StructField("soil_key", T.LongType()),
        T.StructField("production_tons", T.DecimalType(10, 2)),
        T.StructField("area_hectares", T.DecimalType(10, 2)),
        T.StructField("yield_per_hectare", T.DecimalType(10, 2)),
    ]
)


def _tiny_star(spark, facts, crops, regions, times):
    fact = spark.createDataFrame(
        [(i, c, r, 1, t, 1, Decimal(p), Decimal("1.00"), None if y is None else Decimal(y))
         for i, c, r, t, p, y in facts],
        FACT_SCHEMA,
    )
    crop = spark.createDataFrame(crops, "crop_key long, crop_name string, crop_category string")
    region = spark.createDataFrame(
        regions, "region_key long, state_name string, district string, climate_zone string"
    )
    time = spark.createDataFrame(times, "time_key long, year int, season string")
    empty = spark.createDataFrame([], "weather_key long")
    return Star(fact=fact, crop=crop, region=region, weather=empty, time=time, soil=empty)


def test_dashboard_laws(spark, sf_dir):
    star = Star.load(spark, sf_dir)
    shares = [r.share_percent for r in dashboard.category_share(star).collect()]
    assert abs(sum(shares) - 100.0) < 1e-6
    best = [r.percent_of_best for r in dashboard.yield_by_weather(star).collect()]
    assert max(best) == pytest.approx(100.0)


def test_neighbours_keep_null_years_and_ids(spark):
    from cropspark.operators.sequence import with_neighbours

    rows = [("a", None, 5, 1.0), ("a", 2000, None, 2.0), ("a", 2000, 3, 3.0), ("a", 2001, 1, 4.0), (None, 2000, 1, 9.0)]
    df = spark.createDataFrame(rows, "g string, y int, id long, v double")
    for width in (1, 1 << 20):
        out = with_neighbours(df, ["g"], "y", "id", "v", before=1, after=1, chunk_width=width)
        got = {(r.g, r.v): (r._prev1, r._next1) for r in out.collect()}
        assert got == {("a", 1.0): (None, 2.0), ("a", 2.0): (1.0, 3.0), ("a", 3.0): (2.0, 4.0),
                       ("a", 4.0): (3.0, None), (None, 9.0): (None, None)}


def test_hot_chunks_are_cut_to_bounded_pieces(spark):
    from pyspark.sql import functions as F

    from cropspark.operators.sequence import _split_hot_chunks

    # A third of the rows are copies of one id; the rest are spread out.
    hot = spark.range(3000).select(F.lit("g").alias("g"), F.lit(7).cast("long").alias("id"))
    rest = spark.range(6000).select(F.lit("g").alias("g"), (F.col("id") + 100).alias("id"))
    rows = hot.unionByName(rest).withColumn("_u", F.monotonically_increasing_id()).withColumn(
        "_chunk", F.expr("id div 1000")
    )
    cut = _split_hot_chunks(rows, ["g", "_chunk"], ["id", "_u"], max_rows=500, fraction=0.2, seed=3)
    sizes = [r[0] for r in cut.groupBy("g", "_chunk", "_sub").count().select("count").collect()]
    assert sum(sizes) == 9000
    assert max(sizes) < 1000  # without cutting, the chunk holding the hot id has 3,900 rows


def _small_star(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, Decimal(2)), (1, 1, 1, Decimal(4)), (1, 2, 1, Decimal(9)), (2, 1, 2, Decimal(5)), (3, 1, 1, Decimal(7))],
        "weather_key long, crop_key long, soil_key long, yield_per_hectare decimal(10,2)",
    )
    crop = spark.createDataFrame([(1, "Rice"), (2, "Maize")], "crop_key long, crop_name string")
    weather = spark.createDataFrame(
        [(1, "Sunny", 30, 10), (2, "Sunny", 20, 0), (3, None, 10, 5)],
        "weather_key long, weather_condition string, temperature_celsius int, rainfall_mm int",
    )
    soil = spark.createDataFrame(
        [(1, "Clay", 7, 10, 20, 30), (2, "Loam", 6, 11, 19, 30)],
        "soil_key long, soil_type string, ph_level int, nitrogen_content int, phosphorus_content int, potassium_content int",
    )
    return Star(fact, crop, None, weather, None, soil)


def test_seasonal_production_of_an_empty_fact(spark, small_dir):
    from dataclasses import replace

    star = Star.load(spark, small_dir)
    empty = dashboard.seasonal_production(replace(star, fact=star.fact.limit(0)))
    assert empty.columns == ["season", "crop_name", "production"] and empty.count() == 0
