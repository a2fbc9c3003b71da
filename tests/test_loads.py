"""API blocks, local days, raw-zone writes and the weather table, on rows built here.

Block contents, station ids and readings are made up for the tests.
"""

import contextlib
import datetime as dt
import glob
import io

from pyspark.sql import functions as F

from meteolake.functions.timefn import day_bounds, hours_between, trailing_days
from meteolake.operators import blocks as B
from meteolake.operators.requests import clock_change_days
from meteolake.schema import MEASURES, TABLE_SCHEMA
from meteolake.sources import weather_table as wt

BLOCK_SCHEMA = (
    "block_id BIGINT, request_id BIGINT, location_id BIGINT, start_s BIGINT, end_s BIGINT, step_s BIGINT, "
    "variables ARRAY<STRING>, series ARRAY<ARRAY<DOUBLE>>, utc_offset_s INT, received_at TIMESTAMP"
)
RECEIVED = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def _blocks(spark):
    nan = float("nan")
    return spark.createDataFrame(
        [
            (1, 10, 7, 1709269200, 1709280000, 3600, ["temperature_2m", "rain"], [[20.0, 22.0, 23.5], [0.0, nan, 0.5]], 0, RECEIVED),
            (2, 10, 7, 1709269200, 1709269200, 3600, ["temperature_2m"], [[]], 0, RECEIVED),
            (3, 11, 7, 1709269200, 1709280000, 3600, ["temperature_2m", "rain"], [[1.0, 2.0, 3.0], [1.0, 2.0]], 0, RECEIVED),
            (4, 10, 7, 1709269200, 1709280000, 3600, ["temperature_2m", "rain"], [[20.0, 22.0, 23.5], [0.0, nan, 0.5]], 0, RECEIVED),
        ],
        BLOCK_SCHEMA,
    )


def test_decode_axis_names_nan_and_short_arrays(spark):
    rows = B.decode_blocks(_blocks(spark)).where(F.col("block_id") == 1).orderBy("hour").collect()
    assert [r["hour"].strftime("%H:%M") for r in rows] == ["05:00", "06:00", "07:00"]
    assert [r["temperature_2m"] for r in rows] == [20.0, 22.0, 23.5]
    assert [r["rain"] for r in rows] == [0.0, None, 0.5]
    assert all(r["wind_speed_10m"] is None for r in rows)
    ids = {r["block_id"] for r in B.decode_blocks(_blocks(spark)).collect()}
    assert ids == {1, 4}
    assert [r["block_id"] for r in B.invalid_blocks(_blocks(spark)).collect()] == [3]


def test_time_axis_and_integrity(spark):
    axis = B.time_axis(_blocks(spark))
    assert axis.where(F.col("block_id") == 2).count() == 0
    assert axis.where(F.col("block_id") == 3).count() == 3
    info = {r["block_id"]: r for r in B.block_integrity(_blocks(spark)).collect()}
    assert (info[2]["hours"], info[3]["short"], info[1]["nan_values"]) == (0, True, 1)
    assert info[4]["duplicate_of"] == 1 and info[1]["duplicate_of"] is None
    classes = {r["block_id"]: r["copies"] for r in B.response_classes(_blocks(spark)).collect()}
    assert classes[1] == 2 and 4 not in classes


def test_trailing_days_and_local_day_lengths(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 2), 7)], "as_of DATE, days INT")
    first, last = trailing_days("as_of", F.col("days"))
    r = df.select(first.alias("f"), last.alias("l")).first()
    assert (r["f"], r["l"]) == (dt.date(2024, 2, 24), dt.date(2024, 3, 1))
    days = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "America/Bogota"), (dt.date(2024, 3, 31), "Europe/London"), (dt.date(2024, 10, 27), "Europe/London")],
        "day DATE, tz STRING",
    )
    start, end = day_bounds("day", F.col("tz"))
    out = days.select(start.alias("s"), hours_between(start, end).alias("h")).collect()
    assert out[0]["s"].strftime("%Y-%m-%d %H:%M") == "2024-03-01 05:00"
    assert [r["h"] for r in out] == [24, 23, 25]
    cities = spark.createDataFrame([("Europe/London",), ("America/Bogota",)], "timezone STRING")
    changes = clock_change_days(cities, "2024-01-01", "2024-04-01").collect()
    assert [(r["timezone"], r["day"], r["hours"]) for r in changes] == [("Europe/London", dt.date(2024, 3, 31), 23)]


def _hourly(spark, day: dt.date, hours: int, value: float):
    base = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    rows = [(5, base + dt.timedelta(hours=h), *([value] * len(MEASURES))) for h in range(hours)]
    cols = "location_id BIGINT, hour TIMESTAMP, " + ", ".join(f"{m} DOUBLE" for m in MEASURES)
    return spark.createDataFrame(rows, cols)


def test_weather_table_create_append_keyed_and_day_read(spark, scratch):
    path = f"{scratch}/weather"
    assert wt.create_table(spark, path) is True
    assert wt.create_table(spark, path) is False
    assert [r["data_type"] for r in wt.declared_columns(spark, path).collect()][:3] == ["BIGINT", "TIMESTAMP_NTZ", "FLOAT"]
    loaded = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame(
        [(5, dt.datetime(2024, 3, 1, h), *([1.5] * len(MEASURES)), loaded) for h in range(3)], TABLE_SCHEMA
    )
    wt.append_rows(rows, path)
    wt.append_rows(rows.limit(1), path)
    assert wt.read_table(spark, path).count() == 4
    assert wt.append_new_keys(spark, rows, path).count() == 0
    day = wt.read_day(spark, path, dt.date(2024, 3, 1))
    assert day.count() == 4
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        day.explain(mode="formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(day" in plan and "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date" in plan
    later = rows.withColumn("date", F.col("date") + F.expr("INTERVAL 1 DAY"))
    assert wt.append_new_keys(spark, later, path).count() == 3
    assert wt.read_table(spark, path).schema == TABLE_SCHEMA


def test_overwrite_keeps_the_declared_columns(spark, scratch):
    from meteolake.schema import TABLE_DECLARED_SCHEMA, TABLE_SCHEMA

    for name, schema in (("wide", TABLE_SCHEMA), ("declared", TABLE_DECLARED_SCHEMA)):
        path = f"{scratch}/{name}"
        assert wt.create_table(spark, path, schema) and not wt.create_table(spark, path, schema)
        assert wt.read_table(spark, path, schema).count() == 0
        before = wt.declared_columns(spark, path).collect()
        rows = spark.sql("SELECT 1 AS location_id, TIMESTAMP_NTZ'2024-01-02 03:00:00' AS date, 1.5D AS temperature_2m")
        wt.overwrite_table(rows, path)
        assert wt.declared_columns(spark, path).collect() == before
        assert wt.read_table(spark, path, schema).first()["temperature_2m"] == 1.5


def test_keyed_append_reads_only_the_days_it_adds(spark, scratch):
    path = f"{scratch}/keyed"
    wt.create_table(spark, path)
    days = spark.sql("SELECT id AS location_id, TIMESTAMP_NTZ'2024-01-01' + make_interval(0, 0, 0, CAST(id AS INT)) AS date FROM range(5)")
    assert wt.append_new_keys(spark, days, path).count() == 5
    assert wt.append_new_keys(spark, days, path).count() == 0
    plan = wt.new_keys_only(spark, days.where("location_id = 2"), path)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-01-03" in plan
