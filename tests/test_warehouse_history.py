"""Warehouse checks, builds, generic aggregation, join sizes and point-in-time state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropspark.operators import history
from cropspark.operators.relational import aggregate_measures, join, join_kind_sizes
from cropspark.plans import history as hjobs
from cropspark.plans import warehouse
from cropspark.sources.tables import Star, read_table
from tests.conftest import assert_matches_sql

CASES = [
    (warehouse.run_key_violations, warehouse.KEY_VIOLATIONS_SQL),
    (warehouse.run_orphan_keys, warehouse.ORPHAN_KEYS_SQL),
    (warehouse.run_refresh_yield_summary, warehouse.YIELD_SUMMARY_SQL),
    (warehouse.run_aggregate_measures, warehouse.AGGREGATE_MEASURES_SQL),
    (warehouse.run_join_kinds, warehouse.JOIN_KINDS_SQL),
    (hjobs.run_as_of_timestamp, hjobs.AS_OF_TIMESTAMP_SQL),
    (hjobs.run_as_of_offset, hjobs.AS_OF_OFFSET_SQL),
    (hjobs.run_before_change, hjobs.BEFORE_CHANGE_SQL),
    (hjobs.run_snapshot_copy, hjobs.SNAPSHOT_COPY_SQL),
    (hjobs.run_change_history, hjobs.CHANGE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, base), base, sql)


def test_join_sizes_equal_real_joins(spark, odd_dir):
    star = Star.load(spark, odd_dir)
    fact, region = star.fact.select("region_key"), star.region.select("region_key")
    sizes = {r.how: r.result_rows for r in join_kind_sizes(fact, region, "region_key").collect()}
    for how in ("inner", "left", "right", "full", "left_semi", "left_anti"):
        assert sizes[how] == join(fact, region, condition=fact["region_key"] == region["region_key"], how=how).count()
    assert sizes["cross"] == fact.count() * region.count()
    with pytest.raises(ValueError):
        join(fact, region, on="region_key", how="outer_apply")


def test_unknown_aggregate_is_an_error(spark, small_dir):
    fact = read_table(spark, small_dir, "fact_crop_yield")
    with pytest.raises(ValueError):
        aggregate_measures(fact, ["crop_key"], {"production_tons": ["median"]})
    (row,) = aggregate_measures(fact, [], {"production_tons": ["count"]}).collect()
    assert row.production_tons_count == fact.where(F.col("production_tons").isNotNull()).count()


def test_build_star_laws(spark, sf_dir):
    obs = read_table(spark, sf_dir, "crop_observations")
    fact = warehouse.run_build_star(spark, sf_dir)
    assert fact.count() == obs.count()
    got = fact.agg(F.sum("production_tons"), F.sum("area_hectares")).first()
    want = obs.agg(F.sum("Production_in_tons"), F.sum("Area_in_hectares")).first()
    assert got[0] == pytest.approx(want[0]) and got[1] == pytest.approx(want[1])
    # Equal natural keys share a key, different ones do not.
    pairs = fact.join(obs, "_id").select("crop_key", "Crop", "Crop_Type").distinct()
    assert pairs.count() == obs.select("Crop", "Crop_Type").distinct().count()
    assert pairs.select("crop_key").distinct().count() == pairs.count()


def test_refresh_replaces_the_table(spark, small_dir, sf_dir):
    small = warehouse.run_refresh_yield_summary(spark, small_dir).count()
    again = warehouse.run_refresh_yield_summary(spark, sf_dir).count()
    assert spark.table("yield_summary").count() == again != small


def test_normalized_keeps_facts(spark, small_dir):
    out = warehouse.run_build_normalized(spark, small_dir)
    assert out.count() == read_table(spark, small_dir, "fact_crop_yield").count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_normalized_fact_joins_its_levels_without_gaining_rows(spark, which, request):
    tables = warehouse.build_normalized(Star.load(spark, request.getfixturevalue(which)))
    fact = tables["fact_crop_yield"]
    n = fact.count()
    levels = {"dim_crop": "crop_key", "dim_crop_sub_category": "sub_category_key", "dim_region_district": "district_key",
              "dim_soil_subtype": "soil_subtype_key", "dim_weather": "weather_key", "dim_time": "time_key"}
    for name, key in levels.items():
        joined = fact.select(key).join(tables[name].withColumn("_found", F.lit(1)), key, "left")
        assert joined.count() == n, name
        assert joined.where("_found = 1").count() > 0, name


def test_insert_then_delete(spark):
    t10 = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)
    t11 = dt.datetime(2025, 1, 1, 11, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, 1, t10, "I", 1.0, 1.0, 1.0), (1, 2, t11, "D", None, None, None)],
        "yield_id long, change_id long, changed_at timestamp, op string, "
        "production_tons double, area_hectares double, yield_per_hectare double",
    )
    assert history.state_as_of(log, t11).count() == 0
    assert history.state_before_change(log, 2).count() == 1
    hist = history.change_history(log).collect()
    assert [(r.inserts, r.deletes, r.total_rows) for r in hist] == [(1, 0, 1), (0, 1, 1)]


def test_colliding_keys_are_replaced(spark, odd_dir, tmp_path):
    """A hash with seven values makes nearly all keys collide; the star must still be the same."""

    def weak_key(*cols, floating=(), attempt=0):
        good = warehouse.surrogate_key(*cols, floating=floating, attempt=attempt)
        return good if attempt > 1 else F.pmod(good, F.lit(7))

    obs = read_table(spark, odd_dir, "crop_observations")
    built = warehouse.write_star(spark, obs, str(tmp_path / "star"), weak_key)
    assert built.key_report.count() == 0 and built.orphan_report.count() == 0 and built.fact.count() == obs.count()
    plain = warehouse.run_build_star(spark, odd_dir)
    for key in ("crop_key", "region_key", "weather_key", "soil_key"):
        pairs = built.fact.select("_id", F.col(key).alias("one")).join(plain.select("_id", F.col(key).alias("other")), "_id").drop("_id").distinct()
        assert pairs.count() == pairs.select("one").distinct().count() == pairs.select("other").distinct().count()


def test_surrogate_keys_treat_signed_zero_and_nan_as_equal(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (float("nan"),), (None,), (1.5,)], "t double")
    keys = [r[0] for r in df.select(warehouse.surrogate_key("t", floating=("t",))).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 4
