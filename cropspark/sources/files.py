"""File sources and sinks: CSV, Parquet and JSON lines.

Readers take a declared schema; type inference is only used when none is given
(it costs an extra pass over the data and can change between files). Writers
take the save mode explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet", "json")

# Timestamps keep their microseconds and offset in text formats.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Keep blanks at the ends of values: they are data, not padding.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("State_Name", T.StringType()),
        T.StructField("District_Name", T.StringType()),
        T.StructField("Crop_Type", T.StringType()),
        T.StructField("Crop", T.StringType()),
        T.StructField("N", T.DoubleType()),
        T.StructField("P", T.DoubleType()),
        T.StructField("K", T.DoubleType()),
        T.StructField("pH", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("Area_in_hectares", T.DoubleType()),
        T.StructField("Production_in_tons", T.DoubleType()),
        T.StructField("Crop_Year", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def read_files(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read CSV (with header), Parquet or JSON lines; infer types only without a schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.format(fmt)
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    if fmt == "json":
        opts["timestampFormat"] = TIMESTAMP_FORMAT
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt in ("csv", "json"):
        opts["inferSchema"] = "true"
    opts.update(options or {})
    return reader.options(**opts).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV files with a header line; empty fields, quoted or not, read as null."""
    df = read_files(spark, path, "csv", schema)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == "", None).otherwise(F.col(c)) for c in text}) if text else df


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write CSV (with header), Parquet or JSON lines with an explicit save mode."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; expected one of {FORMATS}")
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    if fmt == "json":
        opts["timestampFormat"] = TIMESTAMP_FORMAT
        opts["ignoreNullFields"] = "true"
    opts.update(options or {})
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def export_json_lines(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write one JSON object per row and read the folder back with the same schema."""
    write_files(df, path, "json", mode)
    return read_files(spark, path, "json", df.schema)


@dataclass
class Ingested:
    rows: DataFrame
    quarantine: DataFrame


def conform(df: DataFrame, schema: T.StructType) -> Ingested:
    """Cast columns to declared types; rows with an unreadable field go to quarantine.

    A row is quarantined when a field is non-null in the source but cannot be
    cast (``try_cast`` gives null). Missing columns are added as null.
    """
    casts, failed = {}, []
    for field in schema.fields:
        if field.name in df.columns:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            casts[field.name] = cast
            failed.append(src.isNotNull() & cast.isNull())
        else:
            casts[field.name] = F.lit(None).cast(field.dataType)
    bad = F.lit(False)
    for f in failed:
        bad = bad | f
    flagged = df.withColumn("_unreadable", bad)
    rows = flagged.where(~F.col("_unreadable")).select(*[casts[f.name].alias(f.name) for f in schema.fields])
    quarantine = flagged.where(F.col("_unreadable")).drop("_unreadable")
    return Ingested(rows, quarantine)


def ingest_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out_dir: str,
    fmt: str = "parquet",
    drop: tuple[str, ...] = ("_id",),
) -> DataFrame:
    """Stage an exported document collection as a Parquet table and a CSV copy.

    The export is read under its own schema, conformed to the declared one
    (unreadable rows are written to ``quarantine``), the document id dropped,
    and the rows written as ``table`` (Parquet) and ``csv`` (with a header).
    Returns the staged Parquet table.
    """
    if fmt == "parquet":
        conformed = conform(read_files(spark, path, fmt), schema)
    else:
        # Text formats parse under the declared schema; a record that does not
        # fit is kept whole in a corrupt-record column and sent to quarantine.
        bad = "_corrupt_record"
        with_bad = T.StructType([*schema.fields, T.StructField(bad, T.StringType())])
        raw = read_files(spark, path, fmt, with_bad, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad})
        parsed = conform(raw.where(F.col(bad).isNull()).drop(bad), schema)
        conformed = Ingested(parsed.rows, raw.where(F.col(bad).isNotNull()))
    conformed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    kept = conformed.rows.drop(*drop)
    write_files(kept, f"{out_dir}/table", "parquet", "overwrite")
    staged = spark.read.parquet(f"{out_dir}/table")
    write_files(staged, f"{out_dir}/csv", "csv", "overwrite")
    return staged
