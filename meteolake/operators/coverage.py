"""Coverage of the raw zone: hours present per station-day, late files, distinct station-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.parsing import day_from_path, field_sql, parse_instant, parse_measure_sql, station_from_path
from meteolake.functions.timefn import utc_day
from meteolake.operators.raw import accepted_lines, instant_column, well_formed, with_station
from meteolake.schema import MEASURES


def hourly_coverage(raw_lines: DataFrame) -> DataFrame:
    """Per (location_id, day): hours present, complete, empty (padded) and extra lines.

    Lines are first spread by (station, day) so that both aggregation levels
    (per hour, then per day) reuse one shuffle; a station-day holds at most
    a few dozen lines.
    """
    lines = with_station(well_formed(accepted_lines(raw_lines))).select(
        "location_id",
        instant_column().alias("hour"),
        "fields",
    )
    complete = F.expr(
        " AND ".join(f"({parse_measure_sql(field_sql('fields', i + 1))}) IS NOT NULL" for i in range(len(MEASURES)))
    )
    empty = F.expr(" AND ".join(f"{field_sql('fields', i + 1)} = ''" for i in range(len(MEASURES))))
    typed = lines.where(F.col("hour").isNotNull() & F.col("location_id").isNotNull()).select(
        "location_id", utc_day("hour").alias("day"), "hour", complete.alias("complete"), empty.alias("empty")
    )
    per_hour = (
        typed.repartition("location_id", "day")
        .groupBy("location_id", "day", "hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.col("complete").cast("int")).alias("any_complete"),
            F.min(F.col("empty").cast("int")).alias("all_empty"),
        )
    )
    return per_hour.groupBy("location_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("hours_present"),
        F.sum("any_complete").cast("int").alias("hours_complete"),
        F.sum("all_empty").cast("int").alias("hours_empty"),
        (F.sum("lines") - F.count(F.lit(1))).alias("extra_lines"),
    )


def late_files(raw_lines: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``threshold_hours`` after the end of the day they hold."""
    files = (
        raw_lines.select("path", "modified_at")
        .groupBy("path")
        .agg(F.max("modified_at").alias("landed"))
        .withColumn("day", day_from_path("path"))
        .where(F.col("day").isNotNull())
    )
    day_end = F.to_timestamp(F.concat(F.date_format(F.date_add("day", 1), "yyyy-MM-dd"), F.lit(" 00:00:00+00:00")))
    late = (F.unix_micros("landed") - F.unix_micros(day_end)) / F.lit(3_600_000_000.0)
    return files.select(
        "path", station_from_path("path").alias("location_id"), "day", "landed", late.alias("hours_late")
    ).where(F.col("hours_late") > F.lit(threshold_hours))


def distinct_station_hours(raw_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per lower-cased city directory: exact data lines and approximate distinct (station, hour) keys.

    HyperLogLog++ sketches are merged map-side, so one very large city costs
    no more shuffle than a small one.
    """
    lines = raw_lines.where(F.col("line_no") > 0).select(
        F.lower("city").alias("city"),
        station_from_path("path").alias("st"),
        parse_instant(F.trim(F.substring_index("text", ",", 1))).alias("hour"),
    ).where(F.col("hour").isNotNull())
    return lines.groupBy("city").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.xxhash64("st", "hour"), rsd).alias("approx_hours"),
    )
