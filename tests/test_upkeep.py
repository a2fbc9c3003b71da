"""Monthly report, table consolidation, zone compaction and reports of rejected input.

All weather values, stations and paths here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.operators import blocks
from meteolake.operators.monthly import monthly_weather
from meteolake.plans import upkeep
from meteolake.queries import raw as raw_queries
from meteolake.schema import MEASURES, TABLE_SCHEMA, TRUSTED_SCHEMA
from meteolake.sources import weather_table


def test_monthly_weather_of_two_stations(spark):
    def hour(station, day, h, temp, wind, rain):
        when = dt.datetime(2024, 1, day, h, tzinfo=dt.timezone.utc)
        values = dict.fromkeys(MEASURES, 0.0) | {"temperature_2m": temp, "wind_speed_10m": wind, "rain": rain}
        return (when.date(), when, station, "Alta", *(values[m] for m in MEASURES))

    rows = [hour(1, 1, 0, 5.0, 3.0, 1.0), hour(2, 1, 0, 7.0, 9.0, 2.0), hour(1, 2, 1, 7.0, 1.0, 1.5), hour(1, 3, 2, 1.0, 1.0, 0.0)]
    (found,) = monthly_weather(spark.createDataFrame(rows, TRUSTED_SCHEMA)).collect()
    assert (found["month"], found["stations"], found["hours"]) == (dt.date(2024, 1, 1), 2, 4)
    assert (found["temp_mean"], found["temp_min"], found["temp_max"], found["wind_max"]) == (5.0, 1.0, 7.0, 9.0)
    # Both wet days had 1.5 per station: the earlier one counts.
    assert (found["rain_total"], found["rain_day_max"], found["wettest_day"]) == (2.25, 1.5, dt.date(2024, 1, 1))
    hottest = monthly_weather(spark.createDataFrame(rows, TRUSTED_SCHEMA)).select(F.date_format("hottest_hour", "dd HH").alias("h"))
    assert hottest.first()["h"] == "01 00"
    dry = monthly_weather(spark.createDataFrame(rows[3:], TRUSTED_SCHEMA)).first()
    assert (dry["rain_day_max"], dry["wettest_day"]) == (0.0, None)


def test_consolidated_table_keeps_older_values_and_undated_rows(spark, scratch):
    at = dt.datetime(2024, 1, 1)

    def row(date, loaded_day, first, second):
        loaded = dt.datetime(2024, 1, loaded_day, tzinfo=dt.timezone.utc)
        return (1, date, first, second, *[None] * 20, loaded)

    rows = [row(at, 2, 1.5, 4.0), row(at, 3, float("nan"), 5.0), row(at, 3, None, 6.0), row(None, 2, 9.0, 9.0)]
    path = f"{scratch}/weather"
    weather_table.create_table(spark, path)
    weather_table.append_rows(spark.createDataFrame(rows, TABLE_SCHEMA), path)
    (merged,) = upkeep.consolidate_table(spark, path, f"{scratch}/first").collect()
    assert (merged[MEASURES[0]], merged[MEASURES[1]], merged[MEASURES[2]], merged["copies"]) == (1.5, 6.0, None, 3)
    assert weather_table.read_table(spark, path).schema == TABLE_SCHEMA
    assert weather_table.read_table(spark, path).count() == 1
    assert spark.read.parquet(f"{scratch}/first/undated").count() == 1
    (again,) = upkeep.consolidate_table(spark, path, f"{scratch}/second").collect()
    assert again.asDict() == merged.asDict() | {"copies": 1}


def test_compacted_zone_holds_every_line_unchanged(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/raw_lines.parquet")
    compact = upkeep.compact_raw_zone(lines, f"{scratch}/zone")
    kept = ["path", "line_no", "text", "modified_at"]
    assert compact.columns == ["city", "month", "path", "line_no", "text", "modified_at"]
    assert compact.count() == lines.count()
    assert compact.select(kept).exceptAll(lines.select(kept)).isEmpty()
    assert compact.where("city rlike '[A-Z]'").isEmpty()
    folders = compact.select("city", "month").distinct().count()
    assert len(compact.inputFiles()) == folders


def test_rejected_files_and_lines_are_reported(spark, sf_small, scratch):
    lines = spark.read.parquet(f"{sf_small}/raw_lines.parquet").limit(0)
    header = ",".join(["date", *MEASURES])
    made = [("a", "raw/a/st1/weather_2024-01-01.csv", 0, header), ("a", "raw/a/st1/weather_2024-01-01.csv", 1, "2024-01-01 00:00:00,1"), ("a", "raw/a/st1/weather_2024-01-02.csv", 0, "day,x")]
    rows = spark.createDataFrame([(*r, dt.datetime(2024, 1, 3)) for r in made], lines.schema)
    assert raw_queries.read_and_report(rows, scratch + "/rejects").count() == 0
    assert [r["path"][-14:] for r in spark.read.parquet(scratch + "/rejects/rejected_files").collect()] == ["2024-01-02.csv"]
    assert [r["line_no"] for r in spark.read.parquet(scratch + "/rejects/rejected_lines").collect()] == [1]


def test_block_without_an_array_is_reported_and_not_decoded(spark):
    schema = "block_id BIGINT, request_id BIGINT, location_id BIGINT, start_s BIGINT, end_s BIGINT, step_s BIGINT, variables ARRAY<STRING>, series ARRAY<ARRAY<DOUBLE>>"
    names = ["temperature_2m", "rain"]
    rows = [(1, 1, 1, 0, 7200, 3600, names, [[1.0, 2.0]]), (2, 2, 1, 0, 7200, 3600, names, [[1.0, 2.0], [0.0, 3.0]])]
    received = spark.createDataFrame(rows, schema)
    assert [(r["block_id"], r["rain"]) for r in blocks.decode_blocks(received).orderBy("hour").collect()] == [(2, 0.0), (2, 3.0)]
    assert [r["block_id"] for r in blocks.invalid_blocks(received).collect()] == [1]
