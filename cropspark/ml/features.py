"""Model inputs: a stable train/test split and the fitted feature preparation.

Preparation follows the production model's recipe: numeric features get the
training median for nulls, the three categories are lower-cased, get the
training mode for nulls and become positions in fixed vocabularies, and all ten
values are standardized by the training mean and population deviation.

Fitting runs distributed aggregates and brings back one number or word per
feature. The fitted preparation is a single ``SQLTransformer`` stage, so it is
saved and reloaded with the model as a standard MLlib ``PipelineModel`` and
applies to tables and streams alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.operators.cleaning import most_frequent
from cropspark.operators.ranking import exact_quantiles

NUMERIC_FEATURES = ["N", "P", "K", "pH", "rainfall", "temperature", "Area_in_hectares"]
CATEGORICAL_FEATURES = ["State_Name", "Crop_Type", "Crop"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
LABEL = "Production_in_tons"
KEY = "_id"

# Growing seasons in the model's fixed order (not alphabetical).
SEASONS = ["kharif", "rabi", "whole year", "summer"]


# --- split -----------------------------------------------------------------

def split_column(key: Column, seed: int = 42, test_fraction: float = 0.3) -> Column:
    """'train' or 'test' from a seeded hash of the row key alone.

    The side depends only on the key and the seed, so it does not change with
    partitioning, row order or reruns, and needs no shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000)).cast("double") / F.lit(1_000_000.0)
    return F.when(bucket < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.3, key: str = KEY) -> DataFrame:
    return df.withColumn("split", split_column(F.col(key), seed, test_fraction))


# --- vocabularies ----------------------------------------------------------

@dataclass
class Vocabularies:
    states: list[str]
    seasons: list[str]
    crops: list[str]

    def for_column(self, c: str) -> list[str]:
        return {"State_Name": self.states, "Crop_Type": self.seasons, "Crop": self.crops}[c]


def vocabularies_from_dimensions(region: DataFrame, crop: DataFrame) -> Vocabularies:
    """States: distinct lower-cased names, alphabetical. Crops: lower-cased, trimmed, by first key.

    Both lists come from the (fixed-size) dimension tables, grouped by Spark;
    only the distinct names reach the driver.
    """
    states = [
        r[0]
        for r in region.select(F.lower("state_name").alias("s"))
        .where(F.col("s").isNotNull())
        .distinct()
        .orderBy("s")
        .collect()
    ]
    crops = [
        r[0]
        for r in crop.select(F.lower(F.trim("crop_name")).alias("c"), "crop_key")
        .where(F.col("c").isNotNull())
        .groupBy("c")
        .agg(F.min("crop_key").alias("k"))
        .orderBy("k", "c")
        .collect()
    ]
    return Vocabularies(states, list(SEASONS), crops)


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _vocab_array(values: list[str]) -> str:
    return "array(" + ", ".join(_sql_text(v) for v in values) + ")" if values else "array()"


def position_expr(c: str, vocab: list[str]) -> str:
    """0-based position of the lower-cased value in the vocabulary; null if absent or null."""
    return f"(nullif(array_position({_vocab_array(vocab)}, lower(`{c}`)), 0) - 1)"


def encodable(df: DataFrame, vocab: Vocabularies) -> Column:
    """True when every category is null or, lower-cased, in its vocabulary."""
    ok = F.lit(True)
    for c in CATEGORICAL_FEATURES:
        ok = ok & (F.col(c).isNull() | F.expr(f"array_contains({_vocab_array(vocab.for_column(c))}, lower(`{c}`))"))
    return ok


def ordinal_encode(df: DataFrame, vocab: Vocabularies) -> DataFrame:
    """Positions of the three categories in the fixed vocabularies (null when unknown)."""
    return df.withColumns({c: F.expr(position_expr(c, vocab.for_column(c))).cast("int") for c in CATEGORICAL_FEATURES})


# --- fitted preparation ----------------------------------------------------

@dataclass
class Preparation:
    vocab: Vocabularies
    medians: dict[str, float | None] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)

    def imputed_expr(self, c: str) -> str:
        if c in NUMERIC_FEATURES:
            m = self.medians.get(c)
            return f"CAST(`{c}` AS DOUBLE)" if m is None else f"coalesce(CAST(`{c}` AS DOUBLE), {float(m)!r})"
        mode = self.modes.get(c)
        lowered = f"lower(`{c}`)"
        filled = lowered if mode is None else f"coalesce({lowered}, {_sql_text(mode)})"
        return f"CAST((nullif(array_position({_vocab_array(self.vocab.for_column(c))}, {filled}), 0) - 1) AS DOUBLE)"

    def feature_expr(self, i: int, c: str) -> str:
        mean, scale = self.means.get(c, 0.0), self.scales.get(c, 1.0)
        return f"(({self.imputed_expr(c)}) - {float(mean)!r}) / {float(scale)!r} AS _f{i}"

    def transformer(self) -> SQLTransformer:
        cols = ",\n  ".join(self.feature_expr(i, c) for i, c in enumerate(FEATURES))
        return SQLTransformer(statement=f"SELECT *,\n  {cols}\nFROM __THIS__")

    def stages(self) -> list:
        assembler = VectorAssembler(
            inputCols=[f"_f{i}" for i in range(len(FEATURES))], outputCol="features", handleInvalid="keep"
        )
        return [self.transformer(), assembler]


def usable_rows(df: DataFrame, vocab: Vocabularies) -> tuple[DataFrame, DataFrame]:
    """Rows with a label and known (or null) categories, and the quarantined rest."""
    ok = F.col(LABEL).isNotNull() & encodable(df, vocab)
    flagged = df.withColumn("_usable", F.coalesce(ok, F.lit(False)))
    return flagged.where("_usable").drop("_usable"), flagged.where(~F.col("_usable")).drop("_usable")


def fit_preparation(train: DataFrame, vocab: Vocabularies) -> Preparation:
    """Medians, modes, then means and population deviations of the imputed, encoded values."""
    prep = Preparation(vocab)
    prep.medians = {c: v[0] for c, v in exact_quantiles(train, NUMERIC_FEATURES, [0.5]).items()}
    lowered = train.select(*[F.lower(c).alias(c) for c in CATEGORICAL_FEATURES])
    prep.modes = most_frequent(lowered, CATEGORICAL_FEATURES)
    imputed = train.select(*[F.expr(prep.imputed_expr(c)).alias(c) for c in FEATURES])
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = imputed.agg(*aggs).first()
    for c in FEATURES:
        mean, std = row[f"{c}__mean"], row[f"{c}__std"]
        prep.means[c] = 0.0 if mean is None else mean
        prep.scales[c] = 1.0 if std is None or std == 0 else std
    return prep


def impute_only(df: DataFrame, prep: Preparation) -> DataFrame:
    """Numeric medians and lower-cased category modes filled in, nothing else."""
    exprs = {c: F.expr(prep.imputed_expr(c)) for c in NUMERIC_FEATURES}
    for c in CATEGORICAL_FEATURES:
        mode = prep.modes.get(c)
        exprs[c] = F.lower(F.col(c)) if mode is None else F.coalesce(F.lower(F.col(c)), F.lit(mode))
    return df.withColumns(exprs)


def standardize(df: DataFrame, train: DataFrame, cols: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """(x - training mean) / training population deviation (0 becomes 1); nulls stay null."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std")]
    row = train.agg(*aggs).first()
    exprs = {}
    for c in cols:
        mean, std = row[f"{c}__mean"], row[f"{c}__std"]
        scale = 1.0 if std is None or std == 0 else std
        exprs[c] = (F.col(c).cast("double") - F.lit(mean if mean is not None else 0.0)) / F.lit(scale)
    return df.withColumns(exprs)
