"""Named queries over the trusted and refined zones.

Queries that must leave a zone behind write it under a fresh folder of the
cluster's shared checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators import daily, donors
from meteolake.plans import zones
from meteolake.queries.common import CITY_A, CODES, LABELS, Tables
from meteolake.schema import TEMPERATURE, refined_columns
from meteolake.session import new_work_dir


def build_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw zone into the trusted zone (written), returning it read back."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "trusted")
    zones.build_trusted(t.raw_lines, t.stations(), f"{work}/trusted", f"{work}/rejected_files")
    return zones.read_trusted(spark, f"{work}/trusted")


def read_trusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trusted zone after it was written and read back."""
    return build_trusted(spark, tables_dir)


def complete_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hours of every station-day, those lost on the way filled from the nearest station of the city."""
    t = Tables(spark, tables_dir)
    return donors.complete_station_hours(build_trusted(spark, tables_dir), t.load_requests, t.locations, t.cities)


def build_refined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 46-column daily comparison of the default cities, written and read back."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "refined")
    zones.build_refined(t.trusted(LABELS), f"{work}/refined", LABELS, CODES)
    return zones.read_refined(spark, f"{work}/refined", CODES)


def refresh_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full recompute: trusted zone, then refined zone from it."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "refresh")
    return zones.refresh_zones(
        spark,
        t.raw_lines,
        t.stations(),
        f"{work}/trusted",
        f"{work}/refined",
        LABELS,
        CODES,
        rejected_path=f"{work}/rejected_files",
    )


def _published(spark: SparkSession, tables_dir: str, files: int) -> str:
    t = Tables(spark, tables_dir)
    path = f"{new_work_dir(spark, 'published')}/refined"
    zones.build_refined(t.trusted(LABELS), path, LABELS, CODES, files=files)
    return path


def read_latest_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refined result published as several files, read as the dashboard does."""
    return zones.read_latest_result(spark, _published(spark, tables_dir, files=3), CODES)


def last_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the last published Parquet file by name."""
    return zones.last_file_rows(spark, _published(spark, tables_dir, files=3), CODES)


def order_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily comparison rows in ascending day order."""
    t = Tables(spark, tables_dir)
    return daily.order_by_day(daily.refined_daily(t.trusted(LABELS), LABELS, CODES)).select(*refined_columns(CODES))


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (day, city): row count and the 22 rounded means, every city."""
    return daily.daily_means(Tables(spark, tables_dir).trusted())


def station_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (station, day): row count and the 22 rounded means."""
    return daily.station_daily_means(Tables(spark, tables_dir).trusted())


def split_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trusted rows with their measures spread into per-city columns."""
    return daily.split_by_location(Tables(spark, tables_dir).trusted(), LABELS, CODES)


def location_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily difference of the two default cities' mean temperatures."""
    return daily.location_difference(Tables(spark, tables_dir).trusted(), LABELS)


def location_difference_rowwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of per-row city differences (NULL when rows have one city each)."""
    return daily.location_difference_rowwise(Tables(spark, tables_dir).trusted(), LABELS, CODES)


def compare_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart selection: both cities' daily mean temperature and their difference."""
    t = Tables(spark, tables_dir)
    return daily.compare_locations(daily.refined_daily(t.trusted(LABELS), LABELS, CODES), TEMPERATURE, CODES)


def lead_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart selection: city a's daily mean temperature and its 5 lead means."""
    t = Tables(spark, tables_dir)
    return daily.lead_history(daily.refined_daily(t.trusted(LABELS), LABELS, CODES), TEMPERATURE, CODES[0])


def city_vs_reference_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and city: rounded mean temperature difference from the reference city."""
    return daily.city_vs_reference(Tables(spark, tables_dir).trusted(), CITY_A)
