"""Layouts: rows survive, and the layout lets readers skip data."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cropspark.plans import layout
from tests.conftest import assert_matches_sql

CASES = [
    (layout.run_partition_by_year, layout.FACT_WITH_YEAR_SQL),
    (layout.run_partition_by_list, layout.FACT_SQL),
    (layout.run_bucket_by_hash, layout.FACT_SQL),
    (layout.run_cluster_table, layout.FACT_SQL),
    (layout.run_covering_projection, layout.REGION_TIME_PROJECTION_SQL),
    (layout.run_lookup_layout, layout.FACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rows_survive(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, base), base, sql)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_year_filter_prunes(spark, small_dir, tmp_path):
    fact = spark.read.parquet(f"{small_dir}/fact_crop_yield.parquet")
    out = layout.partition_by_year(spark, fact, str(tmp_path / "y"))
    plan = spark.read.parquet(str(tmp_path / "y")).where(F.col("year") == 2020)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert out.where(F.col("year") == 2020).count() == fact.where((F.col("time_key") / 10000).cast("int") == 2020).count()


def test_clustered_files_do_not_overlap(spark, small_dir, tmp_path):
    fact = spark.read.parquet(f"{small_dir}/fact_crop_yield.parquet")
    layout.cluster_table(spark, fact, str(tmp_path / "c"), ["crop_key", "time_key"], files=6)
    ranges = []
    for f in glob.glob(str(tmp_path / "c" / "*.parquet")):
        t = pq.read_table(f, columns=["crop_key", "time_key"]).to_pandas()
        if len(t):
            keys = list(zip(t.crop_key.fillna(-1), t.time_key.fillna(-1)))
            ranges.append((min(keys), max(keys)))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2


def test_point_lookup(spark, small_dir, tmp_path):
    fact = spark.read.parquet(f"{small_dir}/fact_crop_yield.parquet")
    copy = layout.lookup_layout(spark, fact, str(tmp_path / "l"))
    some = fact.select("yield_id").first()[0]
    assert copy.where(F.col("yield_id") == some).count() == fact.where(F.col("yield_id") == some).count()
    assert copy.where(F.col("yield_id") == -5).count() == 0
    files = glob.glob(str(tmp_path / "l" / "*.parquet"))
    meta = pq.ParquetFile(files[0]).metadata.row_group(0).column(0)
    assert meta.path_in_schema == "yield_id"


def test_bucketed_scan_needs_no_shuffle(spark, small_dir):
    layout.run_bucket_by_hash(spark, small_dir)
    plan = spark.table("fact_bucketed").groupBy("yield_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    files = {r[0] for r in spark.table("fact_bucketed").select(F.input_file_name()).distinct().collect()}
    assert len(files) <= 64


def test_projection_paths_written(spark, small_dir, tmp_path):
    fact = spark.read.parquet(f"{small_dir}/fact_crop_yield.parquet")
    region = spark.read.parquet(f"{small_dir}/dim_region.parquet")
    paths = layout.covering_projection(spark, fact, region, str(tmp_path))
    assert sorted(paths) == sorted(layout.ACCESS_PATHS)
    for p in paths.values():
        assert os.path.isdir(_local(p))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_projections_have_one_row_per_fact_in_sorted_files(spark, which, request, tmp_path):
    base = request.getfixturevalue(which)
    fact = spark.read.parquet(f"{base}/fact_crop_yield.parquet")
    region = spark.read.parquet(f"{base}/dim_region.parquet")
    n = fact.count()
    for name, path in layout.covering_projection(spark, fact, region, str(tmp_path)).items():
        copy = spark.read.parquet(path)
        assert copy.count() == n, name
        # Within a year's folder or the whole copy, no file starts before another one ends.
        key, by = layout.ACCESS_PATHS[name][0][0], ["year"] if name in layout.PER_YEAR else []
        files = copy.where(F.col(key).isNotNull()).groupBy(*by, F.input_file_name().alias("f")).agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
        ranges = sorted((tuple(r[b] or 0 for b in by), r.lo, r.hi) for r in files.collect())
        assert all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(ranges, ranges[1:])), name


def test_table_statistics_equal_brute_force(spark, small_dir):
    stats = {r.column_name: r for r in layout.run_table_statistics(spark, small_dir).collect()}
    fact = spark.read.parquet(f"{small_dir}/fact_crop_yield.parquet").toPandas()
    assert set(stats) == set(fact.columns)
    for c in ["yield_id", "crop_key", "time_key"]:
        assert stats[c].num_nulls == int(fact[c].isna().sum())
        assert int(stats[c].min) == int(fact[c].min()) and int(stats[c].max) == int(fact[c].max())
