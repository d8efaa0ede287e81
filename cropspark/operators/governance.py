"""Column masking over tables, access decisions and the audit log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions.masking import masker_for
from cropspark.functions.times import utc_date

# Permissions granted by each role.
ROLE_PERMISSIONS = {
    "admin": ["read", "write", "delete", "admin", "export"],
    "data_scientist": ["read", "write", "export"],
    "analyst": ["read", "export"],
    "viewer": ["read"],
}


def mask_columns(df: DataFrame, sensitive: Sequence[str]) -> DataFrame:
    """Mask each listed column that exists, choosing the rule from its name."""
    exprs = {c: masker_for(c)(F.col(c)) for c in sensitive if c in df.columns}
    return df.withColumns(exprs) if exprs else df


def grants_table(spark: SparkSession, grants: Mapping[str, Sequence[str]] = ROLE_PERMISSIONS) -> DataFrame:
    rows = [(role, perm) for role, perms in grants.items() for perm in perms]
    return spark.createDataFrame(rows, "role string, permission string")


def decided_requests(
    spark: SparkSession,
    requests: DataFrame,
    users: DataFrame,
    grants: Mapping[str, Sequence[str]] = ROLE_PERMISSIONS,
) -> DataFrame:
    """``requests`` with their user's ``role`` and ``revoked_at``, and whether they are ``allowed``.

    Users are matched exactly on user_id; a revoked user is denied from the
    revocation time on. Roles and permissions compare exactly. The grants table
    is a fixed list of role permissions and is broadcast; the users table is
    joined by Spark's own size-based choice, with adaptive skew handling for
    users who make most of the requests.
    """
    granted = F.broadcast(grants_table(spark, grants).withColumn("granted", F.lit(True)))
    u = users.select("user_id", "role", "revoked_at")
    joined = requests.join(u, "user_id", "left").join(granted, ["role", "permission"], "left")
    active = F.col("revoked_at").isNull() | (F.col("revoked_at") > F.col("requested_at"))
    allowed = F.coalesce(F.col("granted"), F.lit(False)) & active
    return joined.withColumn("allowed", F.coalesce(allowed, F.lit(False))).drop("granted")


def access_decisions(
    spark: SparkSession,
    requests: DataFrame,
    users: DataFrame,
    grants: Mapping[str, Sequence[str]] = ROLE_PERMISSIONS,
) -> DataFrame:
    """Whether each request's user holds the requested permission at request time."""
    return decided_requests(spark, requests, users, grants).select("request_id", "user_id", "permission", "role", "allowed")


def access_review(
    spark: SparkSession,
    requests: DataFrame,
    users: DataFrame,
    grants: Mapping[str, Sequence[str]] = ROLE_PERMISSIONS,
) -> DataFrame:
    """What each user asked for, got and never used, so that unneeded rights can be withdrawn.

    Requests are counted per user before users without any are added. Users whom only the
    requests name have no role; requests that name nobody form one row.
    """
    asked = decided_requests(spark, requests, users, grants).groupBy("user_id").agg(
        F.count_if("allowed").alias("allowed_requests"),
        F.count_if(~F.col("allowed")).alias("denied_requests"),
        F.count_if(F.col("requested_at") >= F.col("revoked_at")).alias("after_revocation"),
        F.collect_set(F.when(F.col("allowed"), F.col("permission"))).alias("used"),
    )
    none = F.array().cast("array<string>")
    held = F.coalesce(*[F.when(F.col("role") == role, F.array(*map(F.lit, perms))) for role, perms in grants.items()], none)
    counts = ("allowed_requests", "denied_requests", "after_revocation")
    return users.select("user_id", "role", "revoked_at").join(asked, "user_id", "full").select(
        "user_id",
        "role",
        "revoked_at",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.array_sort(F.array_except(held, F.coalesce("used", none))).alias("unused_permissions"),
    )


def audit_entries(requests: DataFrame) -> DataFrame:
    """Requests as audit rows: user, action, resource, time and UTC date."""
    return requests.select(
        "request_id",
        "user_id",
        F.col("permission").alias("action"),
        "resource",
        F.col("requested_at").alias("event_time"),
        utc_date(F.col("requested_at")).alias("event_date"),
    ).dropDuplicates(["request_id"])


def append_audit(spark: SparkSession, requests: DataFrame, path: str) -> None:
    """Append requests not yet logged to the audit table at ``path``.

    The table is partitioned by event_date. New rows are anti-joined with the
    logged rows on (event_date, request_id), so a rerun of the same batch, or a
    stream batch replayed after a failure, logs nothing twice. Only the partitions
    of the days in the batch are read.
    """
    entries = audit_entries(requests)
    days = [row.event_date for row in entries.select("event_date").distinct().collect()]
    try:
        logged = spark.read.parquet(path).where(F.col("event_date").isin(days)).select("event_date", "request_id")
        fresh = entries.join(logged, ["event_date", "request_id"], "left_anti")
    except Exception as err:  # a missing table means nothing is logged yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = entries
    fresh.write.mode("append").partitionBy("event_date").parquet(path)


def audit_stream(spark: SparkSession, requests: DataFrame, path: str, checkpoint: str, trigger: str | None = None):
    """Append a stream of access requests to the audit table, each request once.

    Every micro-batch goes through ``append_audit``; a batch replayed after a
    failure is anti-joined with what it already wrote, and the checkpoint makes
    a restarted stream continue after the last committed batch.
    """
    writer = requests.writeStream.foreachBatch(lambda batch, _: append_audit(spark, batch, path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def compliance_report(spark: SparkSession, policy_names: Sequence[str], audit: DataFrame) -> DataFrame:
    """Registered policy count and names with the number of audit entries."""
    names = list(dict.fromkeys(policy_names))
    return audit.agg(F.count(F.lit(1)).alias("audit_log_entries")).select(
        F.lit(len(names)).cast("int").alias("total_policies"),
        "audit_log_entries",
        F.array(*[F.lit(n) for n in names]).cast("array<string>").alias("policies"),
    )
