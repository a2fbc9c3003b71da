"""Named queries over load requests: day ranges, zones and attempt outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import requests as R
from meteolake.queries.common import Tables

# Span of days checked for clock changes (the data covers the first quarter of 2024).
DST_FIRST_DAY = "2024-01-01"
DST_LAST_DAY = "2024-04-01"


def trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's inclusive day range: the n days before its as-of date."""
    return R.request_days(Tables(spark, tables_dir).load_requests)


def day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC bounds and length in hours of each zoned request's local day."""
    return R.request_day_bounds(Tables(spark, tables_dir).load_requests)


def dst_day_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the data's span whose local length is not 24 hours, per city zone."""
    return R.clock_change_days(Tables(spark, tables_dir).cities, DST_FIRST_DAY, DST_LAST_DAY)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load attempts per job and final status, with retries and stopped runs."""
    return R.request_outcomes(Tables(spark, tables_dir).load_requests)


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day groups whose latest attempt did not finish successfully."""
    return R.unfinished_requests(Tables(spark, tables_dir).load_requests)


def missing_location_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested station-days of CSV stations with no trusted rows."""
    t = Tables(spark, tables_dir)
    requested = R.requested_station_days(t.load_requests, t.stations(), "csv")
    present = t.trusted().select("location_id", F.col("fecha").alias("day"))
    return R.missing_station_days(requested, present)
