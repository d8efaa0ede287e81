"""Masking and governance jobs over the application's users and access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.functions import masking
from cropspark.operators import governance
from cropspark.plans.cleaning import REGISTERED_POLICIES
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

SENSITIVE_COLUMNS = ["email", "phone", "full_name", "national_id"]


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_users")


def run_mask_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with the local part of their email masked."""
    return users(spark, base_dir).select("user_id", masking.mask_email(F.col("email")).alias("email"))


# Spark and the SQL engine agree on text functions counting characters.
MASK_EMAIL_SQL = """
WITH p AS (
  SELECT user_id, email,
         regexp_extract(email, '^(.*)@([^@]*)$', 1) AS loc,
         regexp_extract(email, '^(.*)@([^@]*)$', 2) AS dom
  FROM app_users)
SELECT user_id,
       CASE WHEN email IS NULL THEN NULL
            WHEN strpos(email, '@') = 0 THEN email
            WHEN length(loc) > 2 THEN left(loc, 1) || repeat('*', length(loc) - 2) || right(loc, 1) || '@' || dom
            WHEN length(loc) >= 1 THEN left(loc, 1) || '*' || '@' || dom
            ELSE '*@' || dom END AS email
FROM p
"""


def run_mask_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with all but the last four characters of their phone starred."""
    return users(spark, base_dir).select("user_id", masking.mask_phone(F.col("phone")).alias("phone"))


MASK_PHONE_SQL = """
SELECT user_id,
       CASE WHEN length(phone) > 4 THEN repeat('*', length(phone) - 4) || right(phone, 4)
            ELSE phone END AS phone
FROM app_users
"""


def run_mask_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with their full name masked to its first and last characters."""
    return users(spark, base_dir).select("user_id", masking.mask_text(F.col("full_name")).alias("full_name"))


MASK_TEXT_SQL = """
SELECT user_id,
       CASE WHEN length(full_name) > 2
            THEN left(full_name, 1) || repeat('*', length(full_name) - 2) || right(full_name, 1)
            ELSE full_name END AS full_name
FROM app_users
"""


def run_mask_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """All user columns, the sensitive ones masked by the rule their name selects."""
    return governance.mask_columns(users(spark, base_dir), SENSITIVE_COLUMNS)


MASK_COLUMNS_SQL = f"""
WITH e AS ({MASK_EMAIL_SQL}), p AS ({MASK_PHONE_SQL}), t AS ({MASK_TEXT_SQL})
SELECT u.user_id, u.username, t.full_name, e.email, p.phone, u.role, u.payout_account,
       timezone('UTC', u.created_at) AS created_at, timezone('UTC', u.revoked_at) AS revoked_at
FROM app_users u JOIN e USING (user_id) JOIN p USING (user_id) JOIN t USING (user_id)
"""


def run_mask_financial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with only the last four characters of the payout account shown."""
    return users(spark, base_dir).select(
        "user_id", masking.mask_financial(F.col("payout_account")).alias("payout_account")
    )


MASK_FINANCIAL_SQL = """
SELECT user_id, CASE WHEN payout_account IS NULL THEN NULL
                     ELSE '****' || right(payout_account, 4) END AS payout_account
FROM app_users
"""


def run_access_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each access request is granted by the user's role."""
    return governance.access_decisions(spark, read_table(spark, base_dir, "access_requests"), users(spark, base_dir))


ACCESS_DECISIONS_SQL = """
WITH g(role, permission) AS (VALUES
  ('admin', 'read'), ('admin', 'write'), ('admin', 'delete'), ('admin', 'admin'), ('admin', 'export'),
  ('data_scientist', 'read'), ('data_scientist', 'write'), ('data_scientist', 'export'),
  ('analyst', 'read'), ('analyst', 'export'), ('viewer', 'read'))
SELECT r.request_id, r.user_id, r.permission, u.role,
       COALESCE(g.role IS NOT NULL AND (u.revoked_at IS NULL OR u.revoked_at > r.requested_at), FALSE)
         AS allowed
FROM access_requests r
LEFT JOIN app_users u ON r.user_id = u.user_id
LEFT JOIN g ON g.role = u.role AND g.permission = r.permission
"""


def run_access_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowed, refused and late requests of every user, and the permissions they never used."""
    return governance.access_review(spark, read_table(spark, base_dir, "access_requests"), users(spark, base_dir))


ACCESS_REVIEW_SQL = f"""
WITH g(role, permissions) AS (VALUES
  ('admin', ['admin', 'delete', 'export', 'read', 'write']), ('data_scientist', ['export', 'read', 'write']),
  ('analyst', ['export', 'read']), ('viewer', ['read'])),
d AS ({ACCESS_DECISIONS_SQL}),
a AS (
  SELECT d.user_id, COUNT(*) FILTER (allowed) AS allowed_requests, COUNT(*) FILTER (NOT allowed) AS denied_requests,
         COUNT(*) FILTER (r.requested_at >= u.revoked_at) AS after_revocation,
         list(DISTINCT d.permission) FILTER (allowed) AS used
  FROM d JOIN access_requests r USING (request_id) LEFT JOIN app_users u ON d.user_id = u.user_id GROUP BY d.user_id)
SELECT COALESCE(u.user_id, a.user_id) AS user_id, u.role, timezone('UTC', u.revoked_at) AS revoked_at,
       COALESCE(allowed_requests, 0) AS allowed_requests, COALESCE(denied_requests, 0) AS denied_requests,
       COALESCE(after_revocation, 0) AS after_revocation,
       list_filter(COALESCE(permissions, []), lambda p: NOT list_contains(COALESCE(used, []), p)) AS unused_permissions
FROM app_users u FULL JOIN a ON u.user_id = a.user_id LEFT JOIN g ON g.role = u.role
"""


def audit_log(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    governance.append_audit(spark, read_table(spark, base_dir, "access_requests"), path)
    return spark.read.parquet(path).select(
        "request_id", "user_id", "action", "resource", "event_time", "event_date"
    )


def run_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every access request appended once to a day-partitioned audit table."""
    return audit_log(spark, base_dir, work_dir(spark, "audit_log"))


AUDIT_LOG_SQL = """
SELECT request_id, user_id, permission AS action, resource, timezone('UTC', requested_at) AS event_time,
       CAST(timezone('UTC', requested_at) AS DATE) AS event_date
FROM access_requests
"""


COMPLIANCE_REPORT_SQL = """
SELECT CAST(2 AS INTEGER) AS total_policies, CAST(COUNT(DISTINCT request_id) AS BIGINT) AS audit_log_entries,
       ['observation_policy', 'sensor_policy'] AS policies
FROM access_requests
"""


def run_compliance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered policies and the number of audit entries."""
    audit = audit_log(spark, base_dir, work_dir(spark, "audit_log"))
    return governance.compliance_report(spark, list(REGISTERED_POLICIES), audit)
