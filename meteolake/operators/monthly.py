"""Monthly weather per city, from trusted hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.exact import micro_sum, rounded_mean


def _total(name: str) -> F.Column:
    """Sum of sums made by ``micro_sum``."""
    return F.expr(f"named_struct('exact', CAST(sum({name}.exact) AS DECIMAL(38,0)), 'large', sum({name}.large))").alias(name)


def monthly_weather(trusted: DataFrame) -> DataFrame:
    """One row per city and month: temperatures, strongest wind, rain and the wettest day.

    ``rain_total`` is what an average station got in the month, a day's rain
    what an average station reporting on that day got.  ``hottest_hour`` and
    ``wettest_day`` are the earliest on ties; a month without rain has no
    wettest day.  Hours are first reduced to station-days, so a city with many
    stations never meets in one task row by row.
    """
    hottest = F.struct(F.col("temperature_2m").alias("value"), (-F.unix_micros("hour")).alias("before"))
    station_days = trusted.groupBy("ciudad", "fecha", "location_id").agg(
        F.count("*").alias("hours"),
        micro_sum("temperature_2m").alias("temp"),
        F.min("temperature_2m").alias("temp_min"),
        F.max(hottest).alias("hottest"),
        F.max("wind_speed_10m").alias("wind_max"),
        micro_sum("rain").alias("rain"),
    )
    month = F.trunc("fecha", "month").alias("month")
    months = station_days.groupBy("ciudad", month).agg(
        F.count_distinct("location_id").alias("stations"),
        F.sum("hours").alias("hours"),
        _total("temp"),
        F.min("temp_min").alias("temp_min"),
        F.max("hottest").alias("hottest"),
        F.max("wind_max").alias("wind_max"),
        _total("rain"),
    )
    days = station_days.groupBy("ciudad", "fecha").agg(F.count("*").alias("stations"), _total("rain"))
    day_rain = days.select("ciudad", "fecha", rounded_mean("rain", "stations").alias("rain"))
    wettest = day_rain.groupBy("ciudad", month).agg(F.max(F.struct("rain", (-F.unix_date("fecha")).alias("before"))).alias("wettest"))
    return months.join(wettest, ["ciudad", "month"]).select(
        "ciudad",
        "month",
        "stations",
        "hours",
        rounded_mean("temp", "hours").alias("temp_mean"),
        "temp_min",
        F.col("hottest.value").alias("temp_max"),
        F.timestamp_micros(-F.col("hottest.before")).alias("hottest_hour"),
        "wind_max",
        rounded_mean("rain", "stations").alias("rain_total"),
        F.col("wettest.rain").alias("rain_day_max"),
        F.when(F.col("wettest.rain") > 0, F.date_from_unix_date(-F.col("wettest.before"))).alias("wettest_day"),
    )
