"""Merging, repairing and curating tables: SQL on whole tables, and the laws of each job."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropspark.plans import maintenance
from cropspark.plans.warehouse import star_tables
from cropspark.sources.tables import Star, read_table
from tests.conftest import assert_matches_sql, rows_multiset

CASES = [
    (maintenance.run_merge_yield_changes, maintenance.MERGE_YIELD_CHANGES_SQL),
    (maintenance.run_repair_warehouse, maintenance.REPAIR_WAREHOUSE_SQL),
    (maintenance.run_curate_observations, maintenance.CURATE_OBSERVATIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf", "odd"])
def base(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, job, sql):
    assert_matches_sql(job(spark, base), base, sql)


def _same(one, other):
    return rows_multiset(one.collect()) == rows_multiset(other.collect())


def test_merging_twice_changes_nothing(spark, base):
    fact, changes = read_table(spark, base, "fact_crop_yield"), read_table(spark, base, "yield_changes")
    once = maintenance.merge_changes(fact, changes)
    assert _same(maintenance.merge_changes(once, changes), once)
    assert once.schema.simpleString() == fact.schema.simpleString()


def test_merge_takes_the_latest_change_of_repeated_rows(spark):
    fact = spark.createDataFrame(
        [(1, 7, Decimal(5)), (1, 7, Decimal(5)), (2, 8, Decimal(6)), (3, 9, Decimal(1))], "yield_id long, crop_key long, tons decimal(10,2)"
    )
    log = spark.createDataFrame(
        [(1, 1, "U", Decimal(7)), (1, 2, "U", Decimal(9)), (2, 3, "D", None), (4, 1, "D", None), (4, 4, "I", None), (5, 5, "D", None)],
        "yield_id long, change_id long, op string, tons decimal(10,2)",
    )
    merged = maintenance.merge_changes(fact, log, payload=["tons"]).collect()
    assert sorted(map(str, map(tuple, merged))) == sorted(
        map(str, [(1, 7, Decimal("9.00")), (1, 7, Decimal("9.00")), (3, 9, Decimal("1.00")), (4, None, None)])
    )


def test_merging_never_sorts_the_facts(spark, sf_dir):
    tables = [read_table(spark, sf_dir, name) for name in ("fact_crop_yield", "yield_changes")]
    bound = "spark.sql.autoBroadcastJoinThreshold"
    given = spark.conf.get(bound)
    spark.conf.set(bound, "-1")
    try:
        plan = maintenance.merge_changes(*tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(bound, given)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_repair_accounts_for_every_row_and_is_stable(spark, base, tmp_path):
    star = Star.load(spark, base)
    repaired = maintenance.repair_star(spark, star, str(tmp_path / "one"))
    aside = [table.agg(F.sum("copies")).first()[0] or 0 for table in (repaired.superseded, repaired.quarantine)]
    assert repaired.fact.count() + sum(aside) == star.fact.count()
    assert repaired.quarantine.where("size(reasons) = 0").count() == 0
    ids = repaired.fact.select("yield_id")
    assert repaired.superseded.join(ids, "yield_id", "left_anti").count() == 0
    dims = {name.removeprefix("dim_"): table for name, table in repaired.dimensions.items()}
    assert all(table.count() == star_tables(star)[f"dim_{name}"].select(f"{name}_key").distinct().count() for name, table in dims.items())
    again = maintenance.repair_star(spark, Star(fact=repaired.fact, **dims), str(tmp_path / "two"))
    assert _same(again.fact, repaired.fact) and again.superseded.count() + again.quarantine.count() == 0


def test_curating_twice_changes_nothing_and_case_does_not_matter(spark, base):
    observations = read_table(spark, base, "crop_observations")
    curated, quarantine = maintenance.curate(observations)
    again, none = maintenance.curate(curated)
    assert _same(again, curated) and none.count() == 0
    louder = observations.withColumns({c: F.concat(F.lit("  "), F.upper(c), F.lit(" ")) for c in maintenance.CATEGORY_FIELDS})
    assert _same(maintenance.curate(louder)[0], curated)
    assert quarantine.count() == observations.where("Production_in_tons < 0 or Area_in_hectares < 0").count()
