"""Reading and writing the weather table in an external relational database.

These are plain Spark JDBC calls for deployments whose weather table lives
in a database; the jobs of this package work on the Parquet table of
``meteolake.sources.weather_table``.  The database's JDBC driver must be on
the cluster's class path.  (No database is started by this package.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.schema import MEASURES

# Declared column types of the 23-column weather table (zone-less hour, 32-bit measures).
DECLARED_COLUMN_TYPES = ", ".join(["date TIMESTAMP", *[f"{m} REAL" for m in MEASURES]])


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The whole table, read in parallel slices of ``partition_column`` when given."""
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def read_day(spark: SparkSession, url: str, table: str, day: dt.date, properties: dict | None = None) -> DataFrame:
    """One UTC day; the half-open hour range is pushed to the database as a WHERE clause."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    df = read_table(spark, url, table, properties)
    return df.where((F.col("date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("date") < F.lit(end).cast("timestamp_ntz")))


def create_table(df_schema_source: DataFrame, url: str, table: str, properties: dict | None = None,
                 column_types: str = DECLARED_COLUMN_TYPES) -> None:
    """Create the table with its declared column types if it does not exist (existing rows untouched)."""
    props = {"createTableColumnTypes": column_types, **(properties or {})}
    df_schema_source.limit(0).write.jdbc(url, table, mode="ignore", properties=props)


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the rows, keeping the table and its declared types (TRUNCATE, not DROP)."""
    props = {"truncate": "true", **(properties or {})}
    df.write.jdbc(url, table, mode="overwrite", properties=props)


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows with no duplicate check."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


def append_new_keys(spark: SparkSession, df: DataFrame, url: str, table: str, key: list[str],
                    staging_path: str, properties: dict | None = None) -> DataFrame:
    """Append only rows whose key the table lacks; the new rows are staged before the append.

    Staging cuts the lineage to the table being appended to, so a retried
    task never compares against rows appended by the same job.
    """
    existing = read_table(spark, url, table, properties).select(*key)
    df.join(existing, key, "left_anti").write.mode("overwrite").parquet(staging_path)
    new_rows = spark.read.parquet(staging_path)
    append_rows(new_rows, url, table, properties)
    return new_rows
