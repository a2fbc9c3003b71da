"""First load of an empty system, from fetched hours to the refined zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.plans import ingest, zones
from meteolake.sinks import raw_zone
from meteolake.sources import weather_table
from meteolake.sources.raw_zone import read_raw_lines


def initial_load(spark: SparkSession, hours: DataFrame, stations: DataFrame, work_dir: str, labels: tuple[str, str], codes: tuple[str, str]) -> DataFrame:
    """Fill the raw zone, weather table, trusted and refined zone below ``work_dir``; return the refined rows.

    ``hours`` has one row per station and hour.  Stations with source ``csv``
    become files at once; the others go through the weather table, which is
    then exported whole.  A step starts only when the one before it is
    written, and a rerun replaces what it finds.
    """
    raw, table, fetched = f"{work_dir}/raw", f"{work_dir}/weather", f"{work_dir}/fetched"
    hours.join(stations.select("location_id", "source"), "location_id").write.mode("overwrite").parquet(fetched)
    landed = spark.read.parquet(fetched)
    raw_zone.write_csv_by_day(raw_zone.csv_rows(landed.where("source = 'csv'"), stations), raw)
    weather_table.create_table(spark, table)
    weather_table.overwrite_table(ingest.table_rows(landed.where(F.col("source") == "db")), table)
    ingest.export_table(weather_table.read_table(spark, table), stations, raw)
    return zones.refresh_zones(spark, read_raw_lines(spark, raw), stations, f"{work_dir}/trusted", f"{work_dir}/refined", labels, codes)
