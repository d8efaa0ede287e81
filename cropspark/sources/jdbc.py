"""Relational database tables over JDBC.

Reads are split into parallel ranges of a numeric column so that each task
pulls one slice; writes honour the save mode and batch their inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table (or ``(query) alias``) split into ranges of ``partition_column``.

    Without ``bounds`` the column's minimum and maximum are asked of the
    database first, in one query it answers itself (one row comes back). Rows
    outside the bounds still land in the first or last range.
    """
    opts = {"url": url, "dbtable": table, **(options or {})}
    if partition_column:
        if bounds is None:
            probe = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
            b = spark.read.format("jdbc").options(**{**opts, "dbtable": probe}).load().first()
            # By position: databases differ in the case of returned column names.
            bounds = (int(b[0] or 0), int(b[1] or 0))
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1] + 1),
            numPartitions=str(num_partitions),
        )
    return spark.read.format("jdbc").options(**opts).load()


def write_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "errorifexists", options: dict[str, str] | None = None
) -> None:
    """Write rows to a database table with the given save mode."""
    opts = {"url": url, "dbtable": table, "batchsize": "10000", **(options or {})}
    df.write.format("jdbc").mode(mode).options(**opts).save()
