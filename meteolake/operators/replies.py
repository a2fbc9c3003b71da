"""Replies of the forecast service as hourly rows, and reports of those that are of no use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.timefn import utc_day
from meteolake.operators.blocks import decode_blocks, hour_count
from meteolake.schema import MEASURES


def whole_reply() -> Column:
    """Whether a reply has a time axis and one array of its length for each variable."""
    axis = F.col("start_s").isNotNull() & F.col("end_s").isNotNull() & (F.col("step_s") > 0)
    arrays = (F.size("series") == F.size("variables")) & F.forall("series", lambda a: a.isNotNull() & (F.size(a) == hour_count()))
    return F.coalesce(axis & arrays, F.lit(False))


def reply_hours(answers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(call_id, location_id, hour, 22 measures) of every whole reply, and the columns ``keep``."""
    blocks = answers.where(whole_reply()).withColumns({"block_id": F.col("call_id"), "request_id": F.col("call_id")})
    return decode_blocks(blocks, keep=keep).select(F.col("request_id").alias("call_id"), "location_id", "hour", *MEASURES, *(keep or []))


def unanswered_calls(answers: DataFrame) -> DataFrame:
    """Calls without a successful sending: (call_id, location_id, sendings, error)."""
    return answers.where("error IS NOT NULL").select("call_id", "location_id", "sendings", "error")


def unusable_replies(answers: DataFrame) -> DataFrame:
    """Successful replies that do not fit their call: (call_id, hours, variables asked for, array lengths)."""
    lengths = F.transform("series", lambda a: F.size(a)).alias("lengths")
    return answers.where(F.col("error").isNull() & ~whole_reply()).select("call_id", hour_count().alias("hours"), F.size("variables").alias("asked"), lengths)


def latest_call_hours(fetched: DataFrame) -> DataFrame:
    """One row per station and hour inside its call's days: that of the greatest call id, even where it lacks values."""
    inside = fetched.where(utc_day("hour").between(F.col("start_date"), F.col("end_date"))).drop("start_date", "end_date")
    latest = Window.partitionBy("location_id", "hour").orderBy(F.desc("call_id"))
    return inside.withColumn("place", F.row_number().over(latest)).where("place = 1").drop("place", "call_id")
