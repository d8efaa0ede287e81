"""Masking rules, access decisions, the audit log and the compliance summary."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cropspark.functions import masking
from cropspark.operators import governance
from cropspark.plans import governance as jobs
from tests.conftest import assert_matches_sql

CASES = [
    (jobs.run_mask_email, jobs.MASK_EMAIL_SQL),
    (jobs.run_mask_phone, jobs.MASK_PHONE_SQL),
    (jobs.run_mask_text, jobs.MASK_TEXT_SQL),
    (jobs.run_mask_financial, jobs.MASK_FINANCIAL_SQL),
    (jobs.run_access_decisions, jobs.ACCESS_DECISIONS_SQL),
    (jobs.run_audit_log, jobs.AUDIT_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    base = sf_dir if which == "sf" else odd_dir
    assert_matches_sql(job(spark, base), base, sql)


def _one(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email_examples(spark):
    # Addresses are made up for the test.
    got = _one(spark, masking.mask_email, ["farmer@example.org", "ab@example.org", "a@example.org", "plain",
                                           "a@b@example.org", "@example.org", None, ""])
    assert got == ["f****r@example.org", "a*@example.org", "a*@example.org", "plain",
                   "a*b@example.org", "*@example.org", None, ""]


def test_phone_text_financial_examples(spark):
    assert _one(spark, masking.mask_phone, ["555-0100", "0100", None, ""]) == ["****0100", "0100", None, ""]
    assert _one(spark, masking.mask_text, ["barley", "ab", None, "é多ü"]) == ["b****y", "ab", None, "é*ü"]
    assert _one(spark, masking.mask_financial, ["12345.67", "12", None]) == ["****5.67", "****12", None]
    dec = spark.createDataFrame([(12345.67,)], "v double").select(F.col("v").cast("decimal(12,2)").alias("v"))
    assert [r[0] for r in dec.select(masking.mask_financial(F.col("v"))).collect()] == ["****5.67"]


def test_mask_columns_by_name(spark, sf_dir):
    out = jobs.run_mask_columns(spark, sf_dir)
    raw = jobs.users(spark, sf_dir)
    assert out.columns == raw.columns and out.count() == raw.count()
    joined = out.alias("o").join(raw.alias("r"), "user_id")
    assert joined.where(F.col("o.username") != F.col("r.username")).count() == 0
    assert joined.where(F.col("o.phone") != masking.mask_phone(F.col("r.phone"))).count() == 0
    assert joined.where(F.col("o.email") != masking.mask_email(F.col("r.email"))).count() == 0


def test_access_examples(spark):
    users = spark.createDataFrame(
        [("u1", "analyst", None)], "user_id string, role string, revoked_at timestamp"
    )
    reqs = spark.createDataFrame(
        [(1, "u1", "export"), (2, "u1", "write"), (3, "nobody", "read"), (4, None, "read")],
        "request_id long, user_id string, permission string",
    ).withColumn("requested_at", F.current_timestamp())
    got = {r.request_id: r.allowed for r in governance.access_decisions(spark, reqs, users).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_audit_rerun_logs_once(spark, small_dir, tmp_path):
    path = str(tmp_path / "audit")
    first = jobs.audit_log(spark, small_dir, path).count()
    second = jobs.audit_log(spark, small_dir, path).count()
    assert first == second == jobs.users(spark, small_dir).sparkSession.read.parquet(
        f"{small_dir}/access_requests.parquet").select("request_id").distinct().count()


def test_compliance_report(spark, small_dir):
    (row,) = jobs.run_compliance_report(spark, small_dir).collect()
    assert row.total_policies == 2 and row.policies == ["observation_policy", "sensor_policy"]
    assert row.audit_log_entries > 0


def test_event_date_is_utc_whatever_the_session_zone(spark):
    from cropspark.functions.times import utc_date, utc_iso

    df = spark.createDataFrame([("2026-01-01 23:30:00",)], "t string").select(
        F.to_timestamp("t").alias("ts"))
    before = df.select(utc_date(F.col("ts")), utc_iso(F.col("ts"), spark)).first()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(utc_date(F.col("ts")), utc_iso(F.col("ts"), spark)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(before[0]) == str(after[0]) == "2026-01-01"
    assert before[1] == after[1] == "2026-01-01T23:30:00Z"


def test_audit_stream_logs_each_request_once(spark, small_dir, tmp_path):
    schema = spark.read.parquet(f"{small_dir}/access_requests.parquet").schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", "access_requests.parquet").parquet(small_dir)
    path, ckpt = str(tmp_path / "audit"), str(tmp_path / "ckpt")
    governance.audit_stream(spark, stream, path, ckpt).awaitTermination()
    governance.audit_stream(spark, stream, path, ckpt).awaitTermination()
    # A batch run over the same requests afterwards adds nothing either.
    governance.append_audit(spark, spark.read.parquet(f"{small_dir}/access_requests.parquet"), path)
    logged = spark.read.parquet(path)
    assert logged.count() == logged.select("request_id").distinct().count()
    assert logged.count() == spark.read.parquet(f"{small_dir}/access_requests.parquet").count()


def test_access_decisions_on_a_stream_equal_batch(spark, small_dir, tmp_path):
    requests_path = f"{small_dir}/access_requests.parquet"
    batch_requests = spark.read.parquet(requests_path)
    stream = spark.readStream.schema(batch_requests.schema).option(
        "pathGlobFilter", "access_requests.parquet"
    ).parquet(small_dir)
    users = jobs.users(spark, small_dir)
    decided = governance.access_decisions(spark, stream, users)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    decided.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt).trigger(
        availableNow=True
    ).start().awaitTermination()
    got = spark.read.parquet(out)
    want = governance.access_decisions(spark, batch_requests, users)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
