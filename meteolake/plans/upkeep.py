"""Upkeep of stored data: merging repeated table rows and compacting the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.parsing import day_from_path
from meteolake.schema import MEASURES
from meteolake.sources import weather_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def merged_hours(table: DataFrame) -> DataFrame:
    """One row per station and hour, with the number of ``copies`` it was merged from.

    Each measure is the latest loaded finite value among the copies (the
    greatest on ties), so a newer row without a value never hides an older
    one.  Rows without a date are left out.
    """

    def latest(m: str) -> F.Column:
        finite = f"CASE WHEN abs({m}) < float('Infinity') THEN struct(loaded_at, {m} + float(0) AS value) END"
        return F.expr(f"max({finite}).value").alias(m)

    dated = table.where(F.col("date").isNotNull())
    return dated.groupBy("location_id", "date").agg(*map(latest, MEASURES), F.max("loaded_at").alias("loaded_at"), F.count("*").alias("copies"))


def consolidate_table(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """Replace the rows of the weather table at ``path`` by merged ones; return these.

    Both the merged rows and the rows without a date are written to
    ``work_dir`` (``merged`` and ``undated``) before the table is touched, so
    that nothing is lost if the job stops half way.
    """
    table = weather_table.read_table(spark, path)
    table.where(F.col("date").isNull()).write.parquet(f"{work_dir}/undated")
    merged = merged_hours(table)
    merged.write.parquet(f"{work_dir}/merged")
    stored = spark.read.schema(merged.schema).parquet(f"{work_dir}/merged")
    weather_table.overwrite_table(stored.drop("copies"), path)
    return stored


def compact_raw_zone(raw_lines: DataFrame, path: str) -> DataFrame:
    """Rewrite the raw zone to ``path`` as large files, one folder per city and month; read it back.

    Every line is kept as it is.  City directories that differ only in the
    case of A-Z meet in one folder; files whose path names no day have no month.  Small
    folders are written by one task, large ones are split by size.
    """
    rows = raw_lines.select(
        F.translate("city", UPPER, LOWER).alias("city"),
        F.trunc(day_from_path("path"), "month").alias("month"),
        "path",
        "line_no",
        "text",
        "modified_at",
    )
    # Folder names cannot tell an empty text from a missing one, so both columns are stored as well.
    placed = rows.withColumns({"in_city": F.col("city"), "in_month": F.col("month")}).hint("rebalance", "in_city", "in_month")
    placed.sortWithinPartitions("in_city", "in_month", "path", "line_no").write.partitionBy("in_city", "in_month").parquet(path)
    return raw_lines.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
