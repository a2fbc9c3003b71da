"""The nightly chain for one as-of date.

1. CSV stations: load yesterday, clip to the UTC day, pad to 24 hours and
   replace that day's raw files.
2. Table stations: append yesterday's hours not yet stored.
3. Export yesterday's table rows (including those just appended) to the raw zone.
4. Rebuild the trusted zone from the raw zone plus the files written now, then
   the refined daily comparison from it.

Each step runs only after the previous one succeeded (an exception stops the
chain).  Every step is idempotent, so rerunning the same as-of date changes
nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.parsing import day_from_path, station_from_path
from meteolake.plans import ingest, zones
from meteolake.sources import weather_table
from meteolake.sources.raw_zone import read_raw_lines


def replace_landed_files(raw_lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Raw lines with newly landed files replacing older files of the same station and day.

    A file is identified by the station and day in its path; every line of an
    older file whose (station, day) a landed file covers is dropped, and the
    landed lines are added.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_st", station_from_path("path")).withColumn("_day", day_from_path("path"))

    covered = keyed(landed).select("_st", "_day").where(F.col("_day").isNotNull()).distinct()
    kept = keyed(raw_lines).join(covered, ["_st", "_day"], "left_anti").drop("_st", "_day")
    return kept.unionByName(landed.select(*raw_lines.columns))


def daily_run(
    spark: SparkSession,
    blocks: DataFrame,
    load_requests: DataFrame,
    stations: DataFrame,
    raw_lines: DataFrame,
    table_path: str,
    landing_root: str,
    trusted_path: str,
    refined_path: str,
    labels: tuple[str, str],
    codes: tuple[str, str],
    as_of: dt.date,
) -> DataFrame:
    """Run the nightly chain for ``as_of``; return the refined rows of the final build.

    A day without rows in the weather table is logged, and the zones are rebuilt all the same.
    """
    day = as_of - dt.timedelta(days=1)
    ingest.ingest_day_csv(blocks, load_requests, stations, as_of, landing_root)
    ingest.ingest_day_db(spark, blocks, load_requests, stations, as_of, table_path)
    table = weather_table.read_table(spark, table_path)
    try:
        ingest.export_day(spark, table, day, stations, landing_root)
    except ingest.NoRows as quiet:
        logging.getLogger(__name__).warning("nothing exported: %s", quiet)
    landed = read_raw_lines(spark, landing_root)
    combined = replace_landed_files(raw_lines, landed)
    zones.build_trusted(combined, stations, trusted_path)
    zones.build_refined(zones.read_trusted(spark, trusted_path), refined_path, labels, codes)
    return zones.read_refined(spark, refined_path, codes)
