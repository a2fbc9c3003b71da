"""Named queries over forecast API response blocks and the loads built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.parsing import day_from_path, field_sql, parse_instant, parse_measure_sql, station_from_path
from meteolake.functions.timefn import utc_day
from meteolake.operators import blocks as B
from meteolake.operators import replies
from meteolake.operators.requests import default_as_of
from meteolake.plans import ingest, reload, setup
from meteolake.queries.common import CODES, LABELS, Tables
from meteolake.schema import MEASURES
from meteolake.session import new_work_dir
from meteolake.sinks import raw_zone
from meteolake.sources.forecast_api import fetch
from meteolake.sources.raw_zone import read_raw_lines


def decode_forecast_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per block and hour with the 22 named measures; unusable blocks are written apart."""
    received = Tables(spark, tables_dir).api_blocks
    B.invalid_blocks(received).write.parquet(new_work_dir(spark, "invalid-blocks"))
    return B.decode_blocks(received)


def fetch_forecast_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that the calls of the forecast service bring, one row per call and hour.

    The service is played by its recorded replies.  Calls without an answer and
    replies that do not fit their call are reported in folders of their own.
    """
    return _fetched(spark, tables_dir).drop("start_date", "end_date")


def _fetched(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    answers = fetch(spark, t.service_calls, t.service_replies)
    replies.unanswered_calls(answers).write.parquet(new_work_dir(spark, "unanswered-calls"))
    replies.unusable_replies(answers).write.parquet(new_work_dir(spark, "unusable-replies"))
    return replies.reply_hours(answers, keep=["start_date", "end_date"])


def backfill_until_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day asked for, and whether repeated calls could load all its hours."""
    t = Tables(spark, tables_dir)
    return reload.backfill_until_complete(spark, t.service_calls, t.service_replies)


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up all zones from the calls of the forecast service alone; the refined rows."""
    hours = replies.latest_call_hours(_fetched(spark, tables_dir))
    return setup.initial_load(spark, hours, Tables(spark, tables_dir).stations(), new_work_dir(spark, "initial-load"), LABELS, CODES)


def time_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's hourly UTC timestamps, end excluded."""
    return B.time_axis(Tables(spark, tables_dir).api_blocks)


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each block's epoch-second bounds as UTC instants."""
    return B.epoch_bounds(Tables(spark, tables_dir).api_blocks)


def block_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block: axis length, array count, short arrays, NaN count and the block it repeats."""
    return B.block_integrity(Tables(spark, tables_dir).api_blocks)


def dedup_forecast_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct API response with its number of deliveries."""
    return B.response_classes(Tables(spark, tables_dir).api_blocks)


def zone_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of a written raw zone, parsed: location_id, day (of the file), hour, 22 measures."""
    lines = read_raw_lines(spark, root).where(F.col("line_no") > 0).withColumn("fields", F.split("text", ",", -1))
    return lines.select(
        station_from_path("path").alias("location_id"),
        day_from_path("path").alias("day"),
        parse_instant(F.trim(F.expr(field_sql("fields", 0)))).alias("hour"),
        *[F.expr(parse_measure_sql(field_sql("fields", i + 1))).alias(m) for i, m in enumerate(MEASURES)],
    )


def zone_files(spark: SparkSession, root: str) -> DataFrame:
    """Per written file (location_id, day): rows, first_hour, last_hour."""
    return zone_rows(spark, root).groupBy("location_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


def write_csv_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all decoded hours as one CSV per station and UTC day; summarise the files written."""
    t = Tables(spark, tables_dir)
    root = f"{new_work_dir(spark, 'csv-by-day')}/raw"
    decoded = B.decode_blocks(t.api_blocks).select("location_id", "hour", *MEASURES)
    raw_zone.write_csv_by_day(raw_zone.csv_rows(decoded, t.stations()), root)
    return zone_files(spark, root)


def replace_csv_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the busiest day with only its hours before 05:00 UTC; other days stay as written."""
    t = Tables(spark, tables_dir)
    root = f"{new_work_dir(spark, 'replace-day')}/raw"
    decoded = B.decode_blocks(t.api_blocks).select("location_id", "hour", *MEASURES)
    stations = t.stations()
    raw_zone.write_csv_by_day(raw_zone.csv_rows(decoded, stations), root)
    row = (
        decoded.groupBy(utc_day("hour").alias("d"))
        .count()
        .orderBy(F.col("count").desc(), F.col("d").asc())
        .first()
    )
    if row is not None:
        day = row["d"]
        early = decoded.where((utc_day("hour") == F.lit(day)) & (F.hour("hour") < 5))
        raw_zone.write_csv_by_day(raw_zone.csv_rows(early, stations), root)
    return zone_files(spark, root).select("location_id", "day", "rows")


def backfill_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the 7-day backfill of CSV stations in the raw zone; the written rows read back."""
    t = Tables(spark, tables_dir)
    root = f"{new_work_dir(spark, 'backfill-raw')}/raw"
    ingest.backfill_to_raw(t.api_blocks, t.load_requests, t.stations(), root)
    return zone_rows(spark, root).select("location_id", "day", "hour", *MEASURES)


def ingest_day_csv(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Daily load of CSV stations for the busiest as-of date; the day's 24 rows per station read back."""
    t = Tables(spark, tables_dir)
    stations = t.stations()
    if as_of is None:
        as_of = default_as_of(spark, t.load_requests, t.api_blocks, stations, "daily", "csv")
    root = f"{new_work_dir(spark, 'ingest-csv')}/raw"
    if as_of is None:
        return spark.createDataFrame([], "location_id BIGINT, hour TIMESTAMP").select(
            "location_id", "hour", *[F.lit(None).cast("double").alias(m) for m in MEASURES]
        )
    ingest.ingest_day_csv(t.api_blocks, t.load_requests, stations, as_of, root)
    return zone_rows(spark, root).select("location_id", "hour", *MEASURES)


def backfill_to_db(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the backfill of table stations into a new weather table; the table read back."""
    t = Tables(spark, tables_dir)
    path = f"{new_work_dir(spark, 'backfill-db')}/weather"
    table = ingest.backfill_to_db(spark, t.api_blocks, t.load_requests, t.stations(), path)
    return table.drop("loaded_at")
