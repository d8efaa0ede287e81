"""Cleaning and data-quality jobs over the exported crop observations.

The observation export carries a document id (``_id``) and a load timestamp
(``recorded_at``); cleaning steps leave both out of their statistics. The id
is kept as the row key and the load time is not returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.operators import cleaning, quality
from cropspark.sources.tables import read_table

OBSERVATION_TEXT = ["State_Name", "District_Name", "Crop_Type", "Crop", "source", "notes"]
OBSERVATION_NUMERIC = [
    "N",
    "P",
    "K",
    "pH",
    "rainfall",
    "temperature",
    "Area_in_hectares",
    "Production_in_tons",
    "Crop_Year",
]
OBSERVATION_COLUMNS = ["_id", *OBSERVATION_TEXT[:4], *OBSERVATION_NUMERIC, *OBSERVATION_TEXT[4:]]
PRODUCTION, AREA = "Production_in_tons", "Area_in_hectares"


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crop_observations")


def _as_double(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in OBSERVATION_NUMERIC})


def run_impute_median_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with numeric nulls at the exact median and text nulls at the mode."""
    obs = observations(spark, base_dir).select(*OBSERVATION_COLUMNS)
    return _as_double(cleaning.impute_median_mode(obs, OBSERVATION_NUMERIC, OBSERVATION_TEXT))


def _median_mode_sql() -> str:
    medians = ",\n       ".join(
        f"quantile_cont({c}, 0.5) AS m_{c}" for c in OBSERVATION_NUMERIC
    )
    modes = "\n".join(
        f"""  , mode_{c} AS (SELECT {c} AS v FROM crop_observations WHERE {c} IS NOT NULL
                GROUP BY {c} ORDER BY COUNT(*) DESC, {c} ASC LIMIT 1)"""
        for c in OBSERVATION_TEXT
    )
    mode_joins = "\n".join(f"LEFT JOIN mode_{c} ON TRUE" for c in OBSERVATION_TEXT)
    cols = []
    for c in OBSERVATION_COLUMNS:
        if c == "_id":
            cols.append("o._id")
        elif c in OBSERVATION_NUMERIC:
            cols.append(f"COALESCE(CAST(o.{c} AS DOUBLE), s.m_{c}) AS {c}")
        else:
            cols.append(f"COALESCE(o.{c}, mode_{c}.v, 'Unknown') AS {c}")
    select = ",\n       ".join(cols)
    return f"""
WITH s AS (SELECT {medians} FROM crop_observations)
{modes}
SELECT {select}
FROM crop_observations o CROSS JOIN s
{mode_joins}
"""


IMPUTE_MEDIAN_MODE_SQL = _median_mode_sql()


def run_fill_nulls_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with numeric nulls at an approximate median and text nulls as Unknown."""
    obs = observations(spark, base_dir).select(*OBSERVATION_COLUMNS)
    return cleaning.fill_nulls_approx(obs, OBSERVATION_NUMERIC, OBSERVATION_TEXT)


def run_minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with every numeric column rescaled to 0..1."""
    obs = observations(spark, base_dir).select(*OBSERVATION_COLUMNS)
    return _as_double(cleaning.minmax_scale(obs, OBSERVATION_NUMERIC))


def _minmax_sql() -> str:
    stats = ",\n       ".join(
        f"MIN(CAST({c} AS DOUBLE)) AS lo_{c}, MAX(CAST({c} AS DOUBLE)) AS hi_{c}" for c in OBSERVATION_NUMERIC
    )
    cols = []
    for c in OBSERVATION_COLUMNS:
        if c in OBSERVATION_NUMERIC:
            cols.append(
                f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
                f"ELSE (CAST({c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
            )
        else:
            cols.append(c)
    select = ",\n       ".join(cols)
    return f"""
WITH s AS (SELECT {stats} FROM crop_observations)
SELECT {select}
FROM crop_observations CROSS JOIN s
"""


MINMAX_SCALE_SQL = _minmax_sql()


def run_derive_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yield per hectare and right-closed temperature and rainfall bands per observation."""
    obs = observations(spark, base_dir)
    out = cleaning.derive_features(obs, production=PRODUCTION, area=AREA)
    return out.select("_id", "yield_per_hectare", "temp_category", "rainfall_category")


DERIVE_FEATURES_SQL = """
SELECT _id,
       CASE WHEN Area_in_hectares = 0 THEN NULL
            ELSE Production_in_tons / Area_in_hectares END AS yield_per_hectare,
       CASE WHEN temperature > 0 AND temperature <= 15 THEN 'Cold'
            WHEN temperature > 15 AND temperature <= 25 THEN 'Moderate'
            WHEN temperature > 25 AND temperature <= 35 THEN 'Warm'
            WHEN temperature > 35 AND temperature <= 50 THEN 'Hot' END AS temp_category,
       CASE WHEN rainfall > 0 AND rainfall <= 50 THEN 'Low'
            WHEN rainfall > 50 AND rainfall <= 100 THEN 'Medium'
            WHEN rainfall > 100 AND rainfall <= 200 THEN 'High'
            WHEN rainfall > 200 AND rainfall <= 500 THEN 'Very High' END AS rainfall_category
FROM crop_observations
"""


def run_derive_features_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yield per hectare and the left-closed, open-topped temperature band per observation."""
    obs = observations(spark, base_dir)
    out = cleaning.derive_features_open(obs, production=PRODUCTION, area=AREA)
    return out.select("_id", "yield_per_hectare", "temp_category")


DERIVE_FEATURES_OPEN_SQL = """
SELECT _id,
       CASE WHEN Area_in_hectares = 0 THEN NULL
            ELSE Production_in_tons / Area_in_hectares END AS yield_per_hectare,
       CASE WHEN temperature < 15 THEN 'Cold'
            WHEN temperature < 25 THEN 'Moderate'
            WHEN temperature < 35 THEN 'Warm'
            ELSE 'Hot' END AS temp_category
FROM crop_observations
"""

LABEL_COLUMNS = ["State_Name", "District_Name", "Crop_Type", "Crop", "source"]


def run_label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observation categories replaced by their sorted positions."""
    obs = observations(spark, base_dir).select("_id", *LABEL_COLUMNS)
    return cleaning.label_encode(obs, LABEL_COLUMNS)


def _label_sql() -> str:
    cols = ",\n       ".join(
        f"CAST(DENSE_RANK() OVER (ORDER BY COALESCE({c}, 'nan')) - 1 AS BIGINT) AS {c}"
        for c in LABEL_COLUMNS
    )
    return f"SELECT _id,\n       {cols}\nFROM crop_observations"


LABEL_ENCODE_SQL = _label_sql()


def run_clip_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations with numeric values capped to the interquartile fences."""
    obs = observations(spark, base_dir).select(*OBSERVATION_COLUMNS)
    return _as_double(cleaning.clip_outliers(obs, OBSERVATION_NUMERIC))


def _clip_sql() -> str:
    stats = ",\n       ".join(
        f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in OBSERVATION_NUMERIC
    )
    cols = []
    for c in OBSERVATION_COLUMNS:
        if c in OBSERVATION_NUMERIC:
            lo = f"(q1_{c} - 1.5 * (q3_{c} - q1_{c}))"
            hi = f"(q3_{c} + 1.5 * (q3_{c} - q1_{c}))"
            cols.append(
                f"CASE WHEN {c} IS NULL THEN NULL "
                f"ELSE LEAST(GREATEST(CAST({c} AS DOUBLE), {lo}), {hi}) END AS {c}"
            )
        else:
            cols.append(c)
    select = ",\n       ".join(cols)
    return f"""
WITH s AS (SELECT {stats} FROM crop_observations)
SELECT {select}
FROM crop_observations CROSS JOIN s
"""


CLIP_OUTLIERS_SQL = _clip_sql()


def run_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells, null cells and percent filled of the observation table."""
    return quality.completeness(observations(spark, base_dir))


def _completeness_sql() -> str:
    from cropspark.sources.files import OBSERVATION_SCHEMA

    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in OBSERVATION_SCHEMA.names)
    n = len(OBSERVATION_SCHEMA.names)
    return f"""
WITH s AS (SELECT COUNT(*) * {n} AS total, COALESCE(SUM({nulls}), 0) AS missing FROM crop_observations)
SELECT CAST(total AS BIGINT) AS total_cells, CAST(missing AS BIGINT) AS missing_cells,
       CASE WHEN total > 0 THEN ROUND_EVEN(100 * (1 - missing / total), 2) END AS completeness_percent
FROM s
"""


COMPLETENESS_SQL = _completeness_sql()


def run_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative production and area counts of the observation table."""
    return quality.validity(observations(spark, base_dir), production=PRODUCTION, area=AREA)


VALIDITY_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE Production_in_tons < 0) AS BIGINT) AS negative_production,
       CAST(COUNT(*) FILTER (WHERE Area_in_hectares < 0) AS BIGINT) AS negative_area,
       COUNT(*) FILTER (WHERE Production_in_tons < 0) = 0
         AND COUNT(*) FILTER (WHERE Area_in_hectares < 0) = 0 AS is_valid
FROM crop_observations
"""


def run_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unique yield_id is in the fact table."""
    return quality.uniqueness(read_table(spark, base_dir, "fact_crop_yield"), "yield_id")


UNIQUENESS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(DISTINCT yield_id) AS BIGINT) AS "unique",
       CAST(COUNT(*) - COUNT(DISTINCT yield_id) AS BIGINT) AS duplicate_count,
       ROUND_EVEN(100.0 * COUNT(DISTINCT yield_id) / COUNT(*), 2) AS uniqueness_percent
FROM fact_crop_yield
"""


def run_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row quality report of the observation table."""
    return quality.quality_report(observations(spark, base_dir), production=PRODUCTION, area=AREA)


def _quality_report_sql() -> str:
    from cropspark.sources.files import OBSERVATION_SCHEMA

    names = OBSERVATION_SCHEMA.names
    nulls = " + ".join(f"CAST({c} IS NULL AS BIGINT)" for c in names)
    listed = ", ".join(f"'{c}'" for c in names)
    return f"""
WITH s AS (
  SELECT COUNT(*) AS n, COALESCE(SUM({nulls}), 0) AS missing,
         COUNT(*) FILTER (WHERE Production_in_tons < 0) AS neg_p,
         COUNT(*) FILTER (WHERE Area_in_hectares < 0) AS neg_a
  FROM crop_observations)
SELECT CAST(n AS BIGINT) AS row_count, CAST({len(names)} AS INTEGER) AS column_count, [{listed}] AS columns,
       CAST(n * {len(names)} AS BIGINT) AS total_cells, CAST(missing AS BIGINT) AS missing_cells,
       CASE WHEN n > 0 THEN ROUND_EVEN(100 * (1 - missing / (n * {len(names)})), 2) END AS completeness_percent,
       CAST(neg_p AS BIGINT) AS negative_production, CAST(neg_a AS BIGINT) AS negative_area,
       neg_p = 0 AND neg_a = 0 AS is_valid
FROM s
"""


QUALITY_REPORT_SQL = _quality_report_sql()


OBSERVATION_POLICY = quality.Policy(
    name="observation_policy",
    description="Observations must carry the fields the yield model needs",
    required_columns=["State_Name", "Crop", "Area_in_hectares", "Production_in_tons", "soil_type"],
    null_tolerance={"Production_in_tons": 1.0, "temperature": 1.0, "notes": 50.0, "soil_type": 5.0},
)
SENSOR_POLICY = quality.Policy(
    name="sensor_policy",
    description="Sensor landings must name the sensor, time and file",
    required_columns=["sensor_id", "reading_time", "readings", "source_file"],
    null_tolerance={"readings": 5.0},
)
REGISTERED_POLICIES = {p.name: p for p in (OBSERVATION_POLICY, SENSOR_POLICY)}


def _policy_sql() -> str:
    from cropspark.sources.files import OBSERVATION_SCHEMA

    p = OBSERVATION_POLICY
    parts = [
        f"SELECT '{p.name}' AS policy_name, 'required_columns' AS rule, '{c}' AS column_name, "
        f"CAST(NULL AS DOUBLE) AS null_percent, {str(c in OBSERVATION_SCHEMA.names).upper()} AS passed"
        for c in p.required_columns
    ]
    for c, tol in p.null_tolerance.items():
        if c in OBSERVATION_SCHEMA.names:
            pct = f"100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*)"
            parts.append(
                f"SELECT '{p.name}', 'null_tolerance', '{c}', {pct}, "
                f"COALESCE(NOT ({pct} > {float(tol)}), TRUE) FROM crop_observations"
            )
    return "\nUNION ALL\n".join(parts)


POLICY_VALIDATION_SQL = _policy_sql()


def run_policy_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation table checked against the observation policy."""
    return quality.policy_validation(spark, observations(spark, base_dir), REGISTERED_POLICIES, "observation_policy")
