"""Exact means and rounding, block identity, nearest donors and the layout of written files.

All stations, readings and responses are made up for the tests.
"""

import datetime as dt
import glob
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from meteolake.functions.exact import micro_sum, round_decimal_text, rounded_mean
from meteolake.operators import blocks, donors, raw
from meteolake.schema import  TRUSTED_SCHEMA
from meteolake.sinks import zones
from meteolake.sources import weather_table
from meteolake.streaming import jobs

UTC = dt.timezone.utc


def test_means_of_any_size_are_exact(spark):
    rng = random.Random(1)
    groups = [[2e13, 10.49], [1.005, 1.005], [-0.125], [9.5e15, 0.01, -9.5e15], [3e20, -3e20, 10.49], [1e25, 0.5], [0.0, -0.0]]
    groups += [[round(rng.uniform(-50, 50), 3) for _ in range(rng.randint(1, 30))] for _ in range(50)]
    rows = spark.createDataFrame([(k, x) for k, g in enumerate(groups) for x in g], "k INT, x DOUBLE")
    found = rows.groupBy("k").agg(micro_sum("x").alias("total"), F.count("*").alias("n")).select("k", rounded_mean("total", "n").alias("mean"))
    for row in found.collect():
        values = [Decimal(repr(x)) for x in groups[row["k"]]]
        assert row["mean"] == float((sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)), groups[row["k"]]


def test_written_numbers_are_rounded_once(spark):
    texts = ["1.0049999999999999999999e0", "1.005", "-0.125", "0.004", "10049999999999999999.99e-19", ".1005e1", "12.345e-1", "5e-3", "4.9e-3", "1e3", "-1.5E+2", "-0", "12e20", "7", "1e99", "1.e0"]
    found = spark.createDataFrame([(t,) for t in texts], "t STRING").select("t", round_decimal_text("t").alias("x"))
    for row in found.collect():
        value = Decimal(row["t"])
        assert row["x"] == (float(value) if value > 1e30 else float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))), row["t"]
    odd = spark.createDataFrame([("e5",), ("abc",), ("",), (None,), ("1e",)], "t STRING").select(round_decimal_text("t").alias("x"))
    assert {r["x"] for r in odd.collect()} == {None}


def response(block_id, series, request_id=1, received=1):
    return (block_id, request_id, 7, 0, 7200, 3600, ["rain"], series, 0, dt.datetime(2024, 1, received, tzinfo=UTC))


def test_equal_responses_meet_without_arrays_as_keys(spark):
    nan = float("nan")
    rows = [response(5, [[nan, 0.0]]), response(2, [[nan, -0.0]], received=3), response(9, [[nan, 0.0]]), response(3, [[0.0, nan]]), response(4, [[nan, 0.0]], request_id=2)]
    received = spark.createDataFrame(rows, jobs.BLOCKS_SCHEMA)
    classes = {r["block_id"]: (r["copies"], r["first_received"].day) for r in blocks.response_classes(received).collect()}
    assert classes == {2: (3, 1), 3: (1, 1), 4: (1, 1)}
    assert {r["block_id"]: r["duplicate_of"] for r in blocks.block_integrity(received).collect()} == {2: None, 3: None, 4: None, 5: 2, 9: 2}
    shuffles = [line for line in blocks.response_classes(received)._jdf.queryExecution().toString().splitlines() if "Exchange" in line]
    assert shuffles and not any("series" in line.split("ENSURE")[0] for line in shuffles)


def test_smaller_block_id_that_arrives_last_wins(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    arrivals = [[response(8, [[1.0, 2.0]]), response(6, [[3.0, 4.0]])], [response(9, [[1.0, 2.0]])], [response(3, [[1.0, 2.0]]), response(7, [[3.0, 4.0]])]]
    for rows in arrivals:
        spark.createDataFrame(rows, jobs.BLOCKS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        jobs.decode_blocks_once(spark, jobs.landed_stream(spark, landing, jobs.BLOCKS_SCHEMA), out, f"{scratch}/checkpoint").awaitTermination()
    found = sorted((r["block_id"], r["rain"]) for r in jobs.decoded_so_far(spark, out).collect())
    assert found == [(3, 1.0), (3, 2.0), (6, 3.0), (6, 4.0)]


def test_lost_hours_come_from_the_nearest_station(spark):
    rng = random.Random(4)
    places = {k: (round(rng.uniform(6, 7), 1), round(rng.uniform(-75, -74), 1)) for k in range(1, 9)} | {9: (6.5, -74.5), 10: (6.5, -74.5)}
    city = {k: 1 if k < 8 else 2 for k in places}
    locations = spark.createDataFrame([(k, city[k], *at) for k, at in places.items()], "location_id BIGINT, city_id BIGINT, latitude DOUBLE, longitude DOUBLE")
    cities = spark.createDataFrame([(1, "Alta"), (2, "Baja")], "city_id BIGINT, label STRING")
    day, held = dt.datetime(2024, 1, 2, tzinfo=UTC), set()
    for k in places:
        held |= {(k, h) for h in range(20) if rng.random() < 0.4}
    rows = [(day.date(), day + dt.timedelta(hours=h), k, "x", *[float(100 * k + h)] * 22) for k, h in held] + [(day.date(), day + dt.timedelta(minutes=90), 1, "x", *[0.0] * 22)]
    asked = spark.createDataFrame([(1, "daily", dt.date(2024, 1, 4), 1), (10, "backfill", dt.date(2024, 1, 3), 1), (99, "daily", dt.date(2024, 1, 3), 1), (2, "export", dt.date(2024, 2, 3), 1)], "location_id BIGINT, job STRING, as_of DATE, days INT")
    found = donors.complete_station_hours(spark.createDataFrame(rows, TRUSTED_SCHEMA), asked, locations, cities).collect()

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, places[x]) for x in (a, b))
        return math.acos(min(1.0, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    days = {(k, 2) for k, _ in held} | {(10, 2), (1, 3)}
    assert len(found) == 24 * len(days) == len({(r["location_id"], r["hour"]) for r in found})
    for r in found:
        k, h = r["location_id"], r["hour"].hour
        options = [o for o in places if city[o] == city[k] and (o, h) in held and r["hour"].day == 2]
        donor = k if k in options else min(options, key=lambda o: (round(km(k, o), 9), o), default=None)
        assert (r["donor_id"], r["rain"], r["ciudad"]) == (donor, None if donor is None else 100.0 * donor + h, "Alta" if city[k] == 1 else "Baja")


def test_keyed_append_reads_only_the_days_it_brings(spark, scratch):
    path = f"{scratch}/keyed"
    weather_table.create_table(spark, path)
    days = spark.sql("SELECT id AS location_id, TIMESTAMP_NTZ'2024-01-01' + make_interval(0, 0, 0, CAST(id AS INT)) AS date FROM range(9)")
    weather_table.append_new_keys(spark, days, path)
    two = days.where("location_id IN (0, 8)")
    stored = weather_table.new_keys_only(spark, two, path)
    stored.collect()
    scans = [line for line in stored._jdf.queryExecution().toString().splitlines() if "PartitionFilters: [" in line]
    assert scans and all("2024-01-01,2024-01-09" in line.replace(" ", "") for line in scans)
    assert not glob.glob(f"{scratch}/*staging*")


def test_quarantine_splits_each_line_once(spark, sf_small):
    bad = raw.quarantine_lines(spark.read.parquet(f"{sf_small}/raw_lines.parquet"))
    plan = bad._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_zone_write_replaces_everything(spark, scratch):
    path = f"{scratch}/zone"
    for rows in ([(1, "a"), (2, "b")], [(3, "b"), (3, "b")]):
        zones.write_zone_parquet(spark.createDataFrame(rows, "id INT, part STRING"), path, ["part"])
        assert sorted(map(tuple, spark.read.parquet(path).select("id", "part").collect())) == rows
