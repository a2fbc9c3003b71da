"""Asking the forecast service again until every station-day is loaded.

A reply may lack days or hours that a later one brings.  Each round sends only
the calls whose days are not complete yet; the loop on the driver just counts
them, all else are Spark jobs whose results are written round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.timefn import utc_day
from meteolake.operators.replies import reply_hours
from meteolake.schema import MEASURES
from meteolake.session import new_work_dir
from meteolake.sources.forecast_api import fetch

#: Rounds in a row without a new hour after which a call is given up.
PATIENCE = 5


def wanted_days(calls: DataFrame) -> DataFrame:
    """(call_id, location_id, day) for each day that a call asks for."""
    return calls.select("call_id", "location_id", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def backfill_until_complete(spark: SparkSession, calls: DataFrame, replies: DataFrame | None = None, **options: str) -> DataFrame:
    """Fetch the calls' station-days round by round until all their hours hold a value.

    Returns one row per station-day: ``location_id``, ``day``, ``hours`` (with a
    value, 24 when complete), ``round`` (that brought the last of them; null
    without any) and ``complete``.  Incomplete days are those that no reply could fill: a call is given
    up after ``PATIENCE`` rounds in a row without a new hour, and there is no other limit.
    Without ``replies`` the options say how the live service is reached.
    """
    work, number = new_work_dir(spark, "reload"), 0
    asked = calls.withColumns({"sent": F.lit(0), "idle": F.lit(0)})
    loaded = None
    while not asked.isEmpty():
        number += 1
        answers = fetch(spark, asked, replies, **options)
        some = F.coalesce(*(F.col(m) for m in MEASURES)).isNotNull()
        hours = reply_hours(answers, keep=["start_date", "end_date"]).where(some & utc_day("hour").between(F.col("start_date"), F.col("end_date")))
        found = hours.select("location_id", utc_day("hour").alias("day"), "hour").distinct()
        if loaded is not None:
            found = found.join(loaded, ["location_id", "day", "hour"], "left_anti")
        found.withColumn("round", F.lit(number)).write.parquet(f"{work}/hours/turn={number}")
        loaded = spark.read.schema("location_id BIGINT, day DATE, hour TIMESTAMP, round INT").parquet(f"{work}/hours/*")

        by_day = loaded.groupBy("location_id", "day").agg(F.count("*").alias("hours"), F.max("round").alias("round"))
        state = wanted_days(asked).join(by_day, ["location_id", "day"], "left").groupBy("call_id")
        state = state.agg((F.min(F.coalesce("hours", F.lit(0))) < 24).alias("open"), F.coalesce(F.max("round"), F.lit(0)).alias("last"))
        used = answers.select("call_id", "sendings")
        idle = F.when(F.col("last") == number, 0).otherwise(F.col("idle") + 1)
        onward = asked.join(used, "call_id").join(state.where("open"), "call_id").withColumns({"sent": F.col("sent") + F.col("sendings"), "idle": idle})
        onward.where(F.col("idle") < PATIENCE).select(*asked.columns).write.parquet(f"{work}/asked/{number}")
        asked = spark.read.schema(asked.schema).parquet(f"{work}/asked/{number}")
    days = wanted_days(calls).select("location_id", "day").distinct()
    if loaded is None:
        return days.select("*", F.lit(0).cast("long").alias("hours"), F.lit(None).cast("int").alias("round"), F.lit(False).alias("complete"))
    by_day = loaded.groupBy("location_id", "day").agg(F.count("*").alias("hours"), F.max("round").alias("round"))
    count = F.coalesce("hours", F.lit(0)).alias("hours")
    return days.join(by_day, ["location_id", "day"], "left").select("location_id", "day", count, "round", (count >= 24).alias("complete"))
