"""Column cleaning and feature derivation.

Every step that learns from data has a fit step, which runs one distributed
aggregate and brings back one small row of statistics per column, and an apply
step, which turns those statistics into literal column expressions. Applying is
a narrow projection, so a chain of steps stays a single scan of the input no
matter how many steps it has, and fitted statistics can be applied to other
tables and streams.

By default a step touches every column of the matching type; pass ``columns`` to
restrict it (keys such as document ids should normally be left out).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropspark.functions.bands import (
    OPEN_TEMPERATURE_BANDS,
    OPEN_TEMPERATURE_TOP,
    RAINFALL_BANDS,
    TEMPERATURE_BANDS,
    left_closed_open_band,
    right_closed_band,
    safe_ratio,
)
from cropspark.operators.ranking import exact_quantiles, sorted_positions
from cropspark.session import checkpoint_root

UNKNOWN = "Unknown"


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs) if exprs else df


# --- exact median / mode imputation ----------------------------------------

@dataclass
class MedianModeFill:
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, m in self.medians.items():
            value = F.col(c).cast("double")
            exprs[c] = value if m is None else F.coalesce(value, F.lit(float(m)))
        for c, m in self.modes.items():
            exprs[c] = F.coalesce(F.col(c), F.lit(m))
        return _replace(df, exprs)


def most_frequent(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per text column, smallest by code point on ties.

    Counted with a distributed (column, value) aggregate; the winner per column
    is picked with ``min_by`` over (-count, value), which also aggregates
    partially, so no column's values are ever gathered in one place.
    """
    if not cols:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in cols])
    counts = (
        df.select(F.explode(pairs).alias("kv"))
        .select("kv.name", "kv.value")
        .where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("mode")
    )
    found = {r["name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def fit_median_mode(
    df: DataFrame, numeric: list[str] | None = None, text: list[str] | None = None
) -> MedianModeFill:
    numeric = numeric_columns(df) if numeric is None else numeric
    text = text_columns(df) if text is None else text
    medians = {c: v[0] for c, v in exact_quantiles(df, numeric, [0.5]).items()}
    modes = {c: (m if m is not None else UNKNOWN) for c, m in most_frequent(df, text).items()}
    return MedianModeFill(medians, modes)


def impute_median_mode(df: DataFrame, numeric: list[str] | None = None, text: list[str] | None = None) -> DataFrame:
    """Numeric nulls get the exact median (as double); text nulls get the mode or ``Unknown``."""
    return fit_median_mode(df, numeric, text).apply(df)


# --- approximate median fill -----------------------------------------------

def fill_nulls_approx(
    df: DataFrame,
    numeric: list[str] | None = None,
    text: list[str] | None = None,
    relative_error: float = 0.001,
) -> DataFrame:
    """Numeric nulls get an approximate median (types kept); text nulls get ``Unknown``.

    The medians come from one ``percentile_approx`` aggregate over all columns,
    whose rank error is at most ``relative_error`` times the row count.
    """
    numeric = numeric_columns(df) if numeric is None else numeric
    text = text_columns(df) if text is None else text
    exprs = {}
    if numeric:
        accuracy = max(1, int(round(1.0 / relative_error)))
        row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in numeric]).first()
        for c in numeric:
            if row[c] is not None:
                dtype = df.schema[c].dataType
                exprs[c] = F.coalesce(F.col(c), F.lit(row[c]).cast(dtype))
    for c in text:
        exprs[c] = F.coalesce(F.col(c), F.lit(UNKNOWN))
    return _replace(df, exprs)


# --- min-max scaling -------------------------------------------------------

@dataclass
class MinMax:
    bounds: dict[str, tuple[float | None, float | None]]

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (lo, hi) in self.bounds.items():
            x = F.col(c).cast("double")
            if lo is None:
                exprs[c] = x
            elif hi == lo:
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
        return _replace(df, exprs)


def fit_minmax(df: DataFrame, cols: list[str] | None = None) -> MinMax:
    cols = numeric_columns(df) if cols is None else cols
    if not cols:
        return MinMax({})
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    return MinMax({c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols})


def minmax_scale(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(x - min) / (max - min) as double; a constant column gives 0; nulls stay null."""
    return fit_minmax(df, cols).apply(df)


# --- derived features ------------------------------------------------------

def derive_features(
    df: DataFrame,
    production: str = "production",
    area: str = "area",
    temperature: str = "temperature",
    rainfall: str = "rainfall",
) -> DataFrame:
    """Add yield_per_hectare and right-closed temperature and rainfall bands.

    Each derived column is added only when its inputs exist.
    """
    cols = set(df.columns)
    exprs = {}
    if production in cols and area in cols:
        exprs["yield_per_hectare"] = safe_ratio(F.col(production), F.col(area))
    if temperature in cols:
        exprs["temp_category"] = right_closed_band(F.col(temperature), TEMPERATURE_BANDS)
    if rainfall in cols:
        exprs["rainfall_category"] = right_closed_band(F.col(rainfall), RAINFALL_BANDS)
    return _replace(df, exprs)


def derive_features_open(
    df: DataFrame, production: str = "production", area: str = "area", temperature: str = "temperature"
) -> DataFrame:
    """Add yield_per_hectare and a left-closed temperature band whose top band is open."""
    cols = set(df.columns)
    exprs = {}
    if production in cols and area in cols:
        exprs["yield_per_hectare"] = safe_ratio(F.col(production), F.col(area))
    if temperature in cols:
        exprs["temp_category"] = left_closed_open_band(
            F.col(temperature), OPEN_TEMPERATURE_BANDS, OPEN_TEMPERATURE_TOP
        )
    return _replace(df, exprs)


# --- label encoding --------------------------------------------------------

MISSING_LABEL = "nan"


def label_encode(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each text value becomes its 0-based position among the column's sorted distinct values.

    A null is first replaced by the text ``nan``. The code table (one row per
    distinct value) is computed with distributed ranks and joined back per
    column; Spark broadcasts it when its measured size is small.
    """
    cols = text_columns(df) if cols is None else cols
    if not cols:
        return df
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_LABEL)) for c in cols})
    # Fitting the encoder is computing the code table once; it is checkpointed
    # (one small table in the shared folder) so that the per-column joins below
    # read it instead of recomputing the ranks each.
    checkpoint_root(df.sparkSession)
    codes = sorted_positions(filled, cols).checkpoint(eager=True)
    out = filled
    for i, c in enumerate(cols):
        table = codes.where(F.col("name") == c).select(
            F.col("value").alias(f"_v{i}"), F.col("code").alias(f"_c{i}")
        )
        out = out.join(table, out[c] == table[f"_v{i}"], "left").withColumn(c, F.col(f"_c{i}")).drop(
            f"_v{i}", f"_c{i}"
        )
    return out


# --- outlier clipping ------------------------------------------------------

@dataclass
class Fences:
    bounds: dict[str, tuple[float | None, float | None]]

    def apply(self, df: DataFrame) -> DataFrame:
        exprs = {}
        for c, (lo, hi) in self.bounds.items():
            x = F.col(c).cast("double")
            if lo is None:
                exprs[c] = x
            else:
                exprs[c] = F.when(x.isNull(), None).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
        return _replace(df, exprs)


def fit_fences(df: DataFrame, cols: list[str] | None = None, k: float = 1.5) -> Fences:
    cols = numeric_columns(df) if cols is None else cols
    quartiles = exact_quantiles(df, cols, [0.25, 0.75])
    bounds = {}
    for c in cols:
        q1, q3 = quartiles[c]
        if q1 is None:
            bounds[c] = (None, None)
        else:
            iqr = q3 - q1
            bounds[c] = (q1 - k * iqr, q3 + k * iqr)
    return Fences(bounds)


def clip_outliers(df: DataFrame, cols: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Cap values to [Q1 - k*IQR, Q3 + k*IQR] (exact, interpolated quartiles); no row dropped."""
    return fit_fences(df, cols, k).apply(df)
