"""Raw-line cleaning and the daily comparison on small rows built here.

The weather values, station ids and paths below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from meteolake.functions.exact import round_decimal_text
from meteolake.functions.parsing import parse_instant, parse_measure
from meteolake.operators import daily, raw
from meteolake.operators.stations import station_cities
from meteolake.operators.trusted import trusted_rows
from meteolake.plans import incremental
from meteolake.schema import FAMILIES, MEASURES, RAW_HEADER
from meteolake.session import stored

T0 = dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc)


def _line(date, temp, wind, rain, last_rain=None):
    """A raw data line whose lead columns repeat each family's base value."""
    values = []
    for f, base in zip(FAMILIES, (temp, wind, rain)):
        values += [str(base)] * (f.max_lead + 1)
    if last_rain is not None:
        values[-1] = last_rain
    return ",".join([date, *values])


def _stations(spark):
    locations = spark.createDataFrame(
        [(1, 10, "csv", None), (2, 20, "db", None)],
        "location_id BIGINT, city_id BIGINT, source STRING, request_tz STRING",
    )
    cities = spark.createDataFrame(
        [(10, "Alta", "alta", "America/Bogota"), (20, "Baja", "baja", "Europe/London")],
        "city_id BIGINT, label STRING, slug STRING, timezone STRING",
    )
    return station_cities(locations, cities)


def _raw(spark, files):
    rows = []
    for path, lines, landed in files:
        for i, text in enumerate(lines):
            rows.append(("x", path, i, text, landed))
    return spark.createDataFrame(rows, "city STRING, path STRING, line_no INT, text STRING, modified_at TIMESTAMP")


def _golden(spark):
    med = [
        RAW_HEADER,
        _line("2024-03-01 05:00:00+00:00", 20, 4, 0),
        _line("2024-03-01 06:00:00+00:00", 22, 6, 0.25),
        _line("2024-03-01 07:00:00+00:00", 99, 9, 9, last_rain=""),
    ]
    lon = [
        RAW_HEADER,
        _line("2024-03-01 05:00:00", 10, 12, 1),
        _line("2024-03-01 08:00:00", 15, 14, 1.01),
        _line("2024-03-02 00:00:00", -0.125, 8, 0),
    ]
    return _raw(
        spark,
        [("raw/alta/st1/weather_2024-03-01.csv", med, T0), ("raw/baja/st2/weather_2024-03-01.csv", lon, T0)],
    )


def test_golden_trusted_and_refined(spark):
    trusted = trusted_rows(_golden(spark), _stations(spark))
    assert trusted.count() == 5
    refined = {r["fecha"]: r for r in daily.refined_daily(trusted, ("Alta", "Baja"), ("alt", "baj")).collect()}
    d1, d2 = refined[dt.date(2024, 3, 1)], refined[dt.date(2024, 3, 2)]
    assert (d1["avg_temp_alt"], d1["avg_viento_alt"], d1["avg_rain_alt"]) == (21.0, 5.0, 0.13)
    assert (d1["avg_temp_baj"], d1["avg_viento_baj"], d1["avg_rain_baj"]) == (12.5, 13.0, 1.01)
    assert d1["diferencia_temp"] == 8.5
    assert d2["avg_temp_alt"] is None and d2["diferencia_temp"] is None
    assert (d2["avg_temp_baj"], d2["avg_viento_baj"], d2["avg_rain_baj"]) == (-0.13, 8.0, 0.0)


def test_rowwise_difference_is_null_when_rows_have_one_city(spark):
    trusted = trusted_rows(_golden(spark), _stations(spark))
    rows = daily.location_difference_rowwise(trusted, ("Alta", "Baja")).collect()
    assert len(rows) == 2 and all(r["diferencia_temp"] is None for r in rows)


def test_swapping_cities_negates_difference(spark):
    trusted = trusted_rows(_golden(spark), _stations(spark))
    ab = {r[0]: r[1] for r in daily.location_difference(trusted, ("Alta", "Baja")).collect()}
    ba = {r[0]: r[1] for r in daily.location_difference(trusted, ("Baja", "Alta")).collect()}
    assert all((ab[k] is None and ba[k] is None) or ab[k] == -ba[k] for k in ab)


def test_bad_header_rejects_whole_file_and_latest_file_wins(spark):
    swapped = RAW_HEADER.replace("temperature_2m,", "X,", 1)
    early = T0
    late = T0 + dt.timedelta(days=3)
    files = [
        ("raw/alta/st1/weather_2024-03-01.csv", [RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 1, 1, 1)], early),
        ("raw/alta/st1/day=2024-03-01/part-00000.csv", ["\ufeff" + RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 2, 2, 2)], late),
        ("raw/alta/st1/weather_2024-03-02.csv", [swapped, _line("2024-03-02 05:00:00+00:00", 3, 3, 3)], late),
        ("raw/alta/st9/weather_2024-03-01.csv", [RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 4, 4, 4)], late),
    ]
    rows = trusted_rows(_raw(spark, files), _stations(spark)).collect()
    assert [(r["location_id"], r["temperature_2m"]) for r in rows] == [(1, 2.0)]
    problems = {r["path"]: r["problem"] for r in raw.validate_headers(_raw(spark, files)).collect()}
    assert problems["raw/alta/st1/day=2024-03-01/part-00000.csv"] == "bom"
    assert problems["raw/alta/st1/weather_2024-03-02.csv"] == "columns"


def test_measure_and_instant_parsing(spark):
    texts = ["junk", "NaN", "nan", "inf", "", " 1.5 ", "-0", "12", "1e3", "n/a", "--"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    assert got[:5] == [None] * 5
    assert got[5:9] == [1.5, 0.0, 12.0, 1000.0]
    assert str(got[6]) == "0.0"
    assert got[9:] == [None, None]
    inst = spark.createDataFrame(
        [("2024-03-01 22:00:00-05:00",), ("2024-03-01 22:00:00",), ("2024-02-30 00:00:00",), ("yesterday",)], "t STRING"
    )
    out = inst.select(F.to_date(parse_instant("t")).alias("d")).collect()
    assert [r["d"] for r in out] == [dt.date(2024, 3, 2), dt.date(2024, 3, 1), None, None]


def test_rounding_of_written_decimals(spark):
    df = spark.createDataFrame([("1.005",), ("-0.125",), ("0.004",), ("-0.004",)], "t STRING")
    got = [r[0] for r in df.select(round_decimal_text("t")).collect()]
    assert got == [1.01, -0.13, 0.0, 0.0]
    assert str(got[3]) == "0.0"


def test_quarantine_reasons(spark):
    lines = [
        RAW_HEADER,
        _line("2024-03-01 05:00:00+00:00", 1, 1, 1),
        _line("2024-03-01 06:00:00+00:00", 1, 1, 1) + ",extra",
        _line("not a date", 1, 1, 1),
        _line("2024-03-01 07:00:00+00:00", "ERR", 1, 1),
        ",".join(["2024-03-01 08:00:00+00:00"] + [""] * 22),
    ]
    got = {r["line_no"]: r["reason"] for r in raw.quarantine_lines(_raw(spark, [("raw/m/st1/weather_2024-03-01.csv", lines, T0)])).collect()}
    assert got == {2: "fields", 3: "date", 4: "value"}


def test_daily_means_ignore_partitioning(spark):
    trusted = trusted_rows(_golden(spark), _stations(spark))
    one = sorted(daily.daily_means(trusted.coalesce(1)).collect())
    many = sorted(daily.daily_means(trusted.repartition(7)).collect())
    assert one == many
    assert set(MEASURES) <= set(daily.daily_means(trusted).columns)


def test_any_finite_decimal_text_is_read(spark):
    from meteolake.functions.parsing import parse_measure, parse_measure_sql

    texts = {"1e003": 1000.0, "2.5E-001": 0.25, "1e100": 1e100, "1e-100": 1e-100, "9.96921e+36": 9.96921e36,
             "9" * 300 + "e99": None, "1e999": None, "inf": None, " -0 ": 0.0, "12,5": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for value in (parse_measure("t"), F.expr(parse_measure_sql("t"))):
        assert {r["t"]: r["v"] for r in df.select("t", value.alias("v")).collect()} == texts


def test_written_decimals_round_once(spark):
    from meteolake.functions.exact import round_decimal_text

    texts = {"1.005": 1.01, "1.0049999999999999999999": 1.0, "-2.675": -2.68, "1e20": 1e20, "1" + "0" * 40: 1e40, "0.5e1": 5.0, "x": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r["t"]: r["v"] for r in df.select("t", round_decimal_text("t").alias("v")).collect()} == texts


def test_fill_values_do_not_stop_the_means(spark):
    from meteolake.functions.exact import micro_sum, rounded_mean, rounded_mean_difference

    rows = [("a", 1.005), ("a", 1.005), ("b", 9.96921e36), ("b", 1.0), ("c", 1e15)]
    sums = spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(micro_sum("x").alias("s"), F.expr("count(x)").alias("n"))
    assert {r["k"]: r["m"] for r in sums.select("k", rounded_mean("s", "n").alias("m")).collect()} == {"a": 1.01, "b": 9.96921e36 / 2, "c": 1e15}
    assert sums.where("k = 'c'").select(rounded_mean_difference("s", "n", "s", "n")).first()[0] == 0.0


def test_line_text_is_shuffled_once_by_path(spark, sf_small):
    from meteolake.queries.common import LABELS, Tables

    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Tables(spark, sf_small).trusted(LABELS)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("ReadSchema: struct<path:string,line_no:int,text:string>") == 2  # headers and lines
        assert plan.count("IsNotNull(line_no), EqualTo(line_no,0)") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)


def test_merged_rows_are_shuffled_once(spark, scratch, monkeypatch):
    plans = {}

    def kept(rows, name):
        plans[name] = rows._jdf.queryExecution().sparkPlan().toString()
        return stored(rows, name)

    monkeypatch.setattr(incremental, "stored", kept)
    zone, stations, golden = f"{scratch}/zone", _stations(spark), _golden(spark)
    newer = _raw(spark, [("raw/alta/st1/weather_late.csv", [RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 1, 1, 1)] * 2, T0 + dt.timedelta(days=1))])
    incremental.ensure_trusted_zone(spark, zone)
    for lines in (golden, newer, golden, newer):
        incremental.merge_into_trusted(spark, zone, lines, stations)
    found = spark.read.parquet(zone).select(*trusted_rows(golden, stations).columns)
    assert sorted(found.collect()) == sorted(trusted_rows(golden.union(newer), stations).collect())
    assert plans["merged"].count("Exchange") == 1


def test_merged_days_are_written_small(spark, scratch):
    incremental.ensure_trusted_zone(spark, f"{scratch}/zone")
    incremental.merge_into_trusted(spark, f"{scratch}/zone", _golden(spark), _stations(spark))
    files = spark.read.parquet(f"{scratch}/zone").inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_new_lines_meet_their_files_without_a_shuffle(spark, scratch, monkeypatch):
    plans = {}

    def kept(rows, name):
        plans[name] = rows._jdf.queryExecution().sparkPlan().toString()
        return stored(rows, name)

    monkeypatch.setattr(incremental, "stored", kept)
    # Made up for the test: a file whose lines differ in their time, landed when the later one did, and one with a wrong header.
    early = _raw(spark, [("raw/alta/st1/weather_a.csv", [RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 1, 1, 1)], T0)])
    late = early.where("line_no = 0").withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 2 DAYS"))
    other = _raw(spark, [("raw/alta/st1/weather_b.csv", [RAW_HEADER, _line("2024-03-01 05:00:00+00:00", 2, 2, 2)], T0 + dt.timedelta(days=1))])
    bad = _raw(spark, [("raw/alta/st1/weather_c.csv", ["date,rain", _line("2024-03-01 06:00:00+00:00", 3, 3, 3)], T0)])
    lines, stations = early.where("line_no > 0").union(late).union(other).union(bad), _stations(spark)
    incremental.ensure_trusted_zone(spark, f"{scratch}/zone")
    incremental.merge_into_trusted(spark, f"{scratch}/zone", lines, stations)
    found = spark.read.parquet(f"{scratch}/zone").select(*trusted_rows(lines, stations).columns).collect()
    assert found == trusted_rows(lines, stations).collect() and [row["rain"] for row in found] == [1.0]
    assert "SortMergeJoin" not in plans["merge-new"]
