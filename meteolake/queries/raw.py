"""Named queries over the raw CSV zone (held as the ``raw_lines`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.exact import round_decimal_text
from meteolake.functions.parsing import field_sql, parse_measure, station_from_path
from meteolake.operators import raw
from meteolake.plans import upkeep
from meteolake.queries.common import Tables
from meteolake.schema import PROJECTED_COLUMNS
from meteolake.session import new_work_dir


def read_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of files with the standard header, as 23 text columns.

    Files with another header and lines with a wrong number of fields are
    written to ``rejected_files`` and ``rejected_lines`` in a folder of their own.
    """
    return read_and_report(Tables(spark, tables_dir).raw_lines, new_work_dir(spark, "raw-zone"))


def read_and_report(raw_lines: DataFrame, folder: str) -> DataFrame:
    """The text columns of all good lines; reports in ``folder`` name whole files and single lines left out."""
    files = raw.validate_headers(raw_lines).where(F.col("problem").isin("order", "columns"))
    files.drop("ok").write.parquet(f"{folder}/rejected_files")
    # Stored once, so that good and bad lines come from one pass over the zone.
    accepted = raw.accepted_lines(raw_lines).select("path", "line_no", "text", "fields")
    accepted.write.parquet(f"{folder}/accepted_lines")
    lines = raw_lines.sparkSession.read.schema(accepted.schema).parquet(f"{folder}/accepted_lines")
    raw.bad_field_count_lines(lines).write.parquet(f"{folder}/rejected_lines")
    return raw.text_columns(lines)


def validate_raw_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: its header and what is wrong with it."""
    return raw.validate_headers(Tables(spark, tables_dir).raw_lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable data lines of accepted files with the reason, written apart and read back."""
    bad = raw.quarantine_lines(Tables(spark, tables_dir).raw_lines)
    folder = new_work_dir(spark, "quarantine")
    bad.write.parquet(folder)
    return spark.read.schema(bad.schema).parquet(folder)


def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone rewritten as a few large files per city and month, every line unchanged."""
    return upkeep.compact_raw_zone(Tables(spark, tables_dir).raw_lines, new_work_dir(spark, "compact-raw"))


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 22 measures of each well-formed data line as numbers."""
    return raw.cast_measures(Tables(spark, tables_dir).raw_lines)


def derive_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's instant and its UTC day."""
    return raw.derive_day(Tables(spark, tables_dir).raw_lines)


def tag_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line tagged with its station's city label (NULL if unknown)."""
    t = Tables(spark, tables_dir)
    lines = t.raw_lines.where(F.col("line_no") > 0).dropDuplicates(["path", "line_no"])
    lines = lines.select("path", "line_no", station_from_path("path").alias("location_id"))
    tagged = lines.join(t.stations().select("location_id", "ciudad"), "location_id", "left")
    return tagged.select("path", "line_no", "ciudad")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 projected columns of every well-formed data line."""
    t = Tables(spark, tables_dir)
    return raw.project_columns(t.raw_lines, t.stations())


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected rows with no missing value in any of the 24 columns."""
    t = Tables(spark, tables_dir)
    return raw.drop_incomplete(raw.project_columns(t.raw_lines, t.stations()))


def filter_day(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Projected rows of one UTC day (default: the day with the most rows)."""
    t = Tables(spark, tables_dir)
    projected = raw.project_columns(t.raw_lines, t.stations())
    if day is None:
        row = (
            projected.where(F.col("fecha").isNotNull())
            .groupBy("fecha")
            .count()
            .orderBy(F.col("count").desc(), F.col("fecha").asc())
            .first()
        )
        if row is None:
            return projected.limit(0)
        day = row["fecha"]
    return raw.filter_day(projected, day).select(*PROJECTED_COLUMNS)


def round_measure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each written base temperature rounded to 2 decimals from its decimal text."""
    lines = raw.well_formed(raw.accepted_lines(Tables(spark, tables_dir).raw_lines))
    text = F.trim(F.expr(field_sql("fields", 1)))
    return lines.where(parse_measure(text).isNotNull()).select(
        "path", "line_no", round_decimal_text(text).alias("temp_2dp")
    )
