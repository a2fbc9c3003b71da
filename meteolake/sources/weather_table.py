"""The keyless relational weather table, kept as a Spark table on shared storage.

The table holds one row per stored hourly reading: ``location_id``, a
zone-less UTC hour ``date`` (TIMESTAMP_NTZ), the 22 measures as 32-bit FLOAT
and ``loaded_at``.  It is stored as Parquet partitioned by the UTC ``day`` of
``date``, so a single-day read prunes to one folder and pushes the hour range
into the scan, appends only add files, and an overwrite replaces the
contents while every write is cast to the declared types.

The same functions accept any Parquet copy of the table (such as an export
of a relational database), partitioned or not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schema import TABLE_SCHEMA
from meteolake.session import shared_dir
from meteolake.sources.tables import path_missing

DAY_PARTITION = "day"
KEY = ["location_id", "date"]


def _declaration(path: str) -> str:
    """Folder beside the table with an empty file of the declared schema; overwriting rows leaves it alone."""
    return f"{path.rstrip('/')}_declared"


def conform(df: DataFrame, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """Cast and order columns to the declared table types (missing columns become NULL)."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY_PARTITION, F.to_date("date"))


def _writer(df: DataFrame):
    # Rebalanced by day: small days share a task (few files), a busy day is
    # split into advisory-size pieces instead of funnelling through one task.
    return _with_day(df).hint("rebalance", DAY_PARTITION).write.partitionBy(DAY_PARTITION)


def create_table(spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA) -> bool:
    """Create the table with its declared columns if absent; return True when created.

    An existing table (and every row in it) is left untouched.
    """
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    empty.coalesce(1).write.mode("overwrite").parquet(_declaration(path))
    _writer(empty).mode("ignore").parquet(path)
    return True


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table folder exists (possibly still without rows)."""
    try:
        spark.read.schema(TABLE_SCHEMA).parquet(path)
        return True
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return False


def declared_schema(spark: SparkSession, path: str) -> T.StructType:
    """The declared schema recorded when the table was created."""
    return spark.read.parquet(_declaration(path)).schema


def declared_columns(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """(position, column_name, data_type, nullable) of the stored table, in order."""
    schema = declared_schema(spark, path)
    names = columns or [f.name for f in schema.fields if f.name != DAY_PARTITION]
    by_name = {f.name: f for f in schema.fields}
    rows = [
        (i + 1, n, by_name[n].dataType.simpleString().upper(), bool(by_name[n].nullable))
        for i, n in enumerate(names)
    ]
    return spark.createDataFrame(
        rows, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    )


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(DAY_PARTITION, T.DateType())])


def read_table(spark: SparkSession, path: str, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """The whole table with its declared types; Spark splits the scan across tasks."""
    return spark.read.schema(_stored_schema(schema)).parquet(path).select(*[f.name for f in schema.fields])


def read_day(spark: SparkSession, path: str, day: dt.date | str, schema: T.StructType = TABLE_SCHEMA) -> DataFrame:
    """Rows with ``day <= date < day + 1``; the range reaches the scan.

    On the partitioned layout the day folder is pruned; on any Parquet copy
    the hour range is pushed to the reader as a filter on ``date``.
    """
    df = _read_any(spark, path, schema)
    d = F.lit(day).cast("date")
    start = F.to_timestamp_ntz(F.lit(str(day)))
    end = F.to_timestamp_ntz(F.lit(str(_next_day(day))))
    cond = (F.col("date") >= start) & (F.col("date") < end)
    if DAY_PARTITION in df.columns:
        cond = (F.col(DAY_PARTITION) == d) & cond
    return df.where(cond).select(*[f.name for f in schema.fields])


def _read_any(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table folder with its stored columns (a day-partitioned table or any Parquet copy)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.read.schema(_stored_schema(schema)).parquet(path)
    return df


def _next_day(day: dt.date | str) -> dt.date:
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return d + dt.timedelta(days=1)


def filter_time_range(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    """Rows with ``start <= column < end`` (end excluded; NULL never matches)."""
    return df.where(
        (F.col(column) >= F.lit(start).cast("timestamp_ntz")) & (F.col(column) < F.lit(end).cast("timestamp_ntz"))
    )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table contents with ``df``, cast to the columns the table was declared with.

    A folder that was never declared gets the default declaration first.
    """
    spark = df.sparkSession
    try:
        schema = declared_schema(spark, path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        schema = TABLE_SCHEMA
        spark.createDataFrame([], schema).coalesce(1).write.parquet(_declaration(path))
    _writer(conform(df, schema)).mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, schema: T.StructType = TABLE_SCHEMA) -> None:
    """Append rows with no duplicate check; existing files are not touched."""
    _writer(conform(df, schema)).mode("append").parquet(path)


def new_keys_only(spark: SparkSession, df: DataFrame, path: str, key: list[str] = KEY) -> DataFrame:
    """Rows of ``df`` whose key the table does not hold yet (a left-anti join on the key).

    Only the folders of days that ``df`` brings are read.
    """
    days = [row["day"] for row in df.select(F.to_date("date").alias("day")).distinct().collect() if row["day"]]
    stored = spark.read.schema(_stored_schema(TABLE_SCHEMA)).parquet(path)
    existing = stored.where(F.col(DAY_PARTITION).isin(days) & F.col("date").isNotNull()).select(*key)
    return df.join(existing, key, "left_anti")


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, key: list[str] = KEY) -> DataFrame:
    """Append only rows whose key is new, and return exactly the appended rows.

    The new rows are checkpointed first (cutting the lineage to the table
    they were compared with), then appended from there, so a retried task can
    never compare against half-appended files.  Running it again appends nothing.
    """
    shared_dir(spark)  # makes sure that there is a folder for the checkpoint
    new_rows = conform(new_keys_only(spark, df, path, key)).checkpoint()
    append_rows(new_rows, path)
    return new_rows
