"""Drill-down totals, zone profiles, yield drivers and published dashboards."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropspark.plans import dashboard, rollups
from cropspark.sources.tables import Star
from cropspark.sources.versions import latest_version, publish_version
from tests.conftest import rows_multiset


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_every_total_is_the_sum_of_its_children(spark, base):
    rows = rollups.run_production_drilldown(spark, base).collect()
    pairs = {(row.region_level, row.crop_level) for row in rows}
    assert len(pairs) == 9
    harvests = {pair: sum(row.harvests for row in rows if (row.region_level, row.crop_level) == pair) for pair in pairs}
    assert set(harvests.values()) == {Star.load(spark, base).fact.count()}
    for upper, lower, level, keys in (
        ("all", "state", 0, ("crop_level", "crop_category", "growing_season")),
        ("state", "district", 0, ("crop_level", "state_name", "crop_category", "growing_season")),
        ("all", "category", 3, ("region_level", "state_name", "district")),
        ("category", "sub_category", 3, ("region_level", "state_name", "district", "crop_category")),
    ):
        parents, children = {}, {}
        for row in rows:
            group = tuple(row[key] for key in keys)
            if row[level] == upper:
                parents[group] = (row.harvests, row.production_tons or 0, row.area_hectares or 0)
            elif row[level] == lower:
                figures = (row.harvests, row.production_tons or 0, row.area_hectares or 0)
                children[group] = tuple(map(sum, zip(children.get(group, (0, 0, 0)), figures)))
        assert parents == children


def test_panels_hold_the_rows_of_their_queries(spark, base):
    shown = dashboard.run_refresh_dashboard(spark, base).persist()
    counts = {row.panel: row["count"] for row in shown.groupBy("panel").count().collect()}
    assert counts.pop("headline_stats") == 4 and len(counts) == 6
    for panel, rows in counts.items():
        assert rows == getattr(dashboard, f"run_{panel}")(spark, base).count()
    states = shown.where("panel = 'production_by_state'").select("label", "value")
    plain = dashboard.run_production_by_state(spark, base).select("state_name", F.col("production").cast("double"))
    assert rows_multiset(states.collect()) == rows_multiset(plain.collect())


def test_readers_see_the_old_or_the_new_version(spark, tmp_path):
    place, reader = str(tmp_path / "panels"), spark.newSession()
    with pytest.raises(FileNotFoundError):
        latest_version(reader, place)
    publish_version(spark.range(3), place)
    before = latest_version(reader, place)
    # A version whose write has not ended, as one that is being written.
    (tmp_path / "panels" / "v999999999999999-unfinished").mkdir()
    spark.range(50).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{place}/v999999999999998-part")
    assert latest_version(reader, place).count() == 3
    publish_version(spark.range(8), place)
    publish_version(spark.range(9), place)
    assert latest_version(reader, place).count() == 9 and before.count() == 3
