"""Load requests: day ranges, local-day bounds and attempt outcomes.

A load request asks the forecast service for the ``days`` days before its
``as_of`` date ('backfill': 7 days, 'daily': 1 day).  Retries repeat the same
(location_id, job, as_of) with a higher attempt; the latest attempt (greatest
requested_at, then request_id) decides whether the station-days are loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.functions.timefn import day_bounds, hours_between, trailing_days

REQUEST_GROUP = ["location_id", "job", "as_of"]
DONE_STATUSES = ("ok", "empty")


def request_days(load_requests: DataFrame) -> DataFrame:
    """(request_id, first_day, last_day): the inclusive range of days requested."""
    first, last = trailing_days("as_of", F.col("days"))
    return load_requests.select("request_id", first.alias("first_day"), last.alias("last_day"))


def request_day_bounds(load_requests: DataFrame) -> DataFrame:
    """(request_id, day, day_start, day_end, hours) of each request sent with a zone.

    ``day`` is the day before as_of; its bounds are the local midnights in
    the request zone, so clock-change days last 23 or 25 hours.
    """
    reqs = load_requests.where(F.col("tz").isNotNull()).select(
        "request_id", F.date_sub("as_of", 1).alias("day"), "tz"
    )
    start, end = day_bounds("day", F.col("tz"))
    return reqs.select(
        "request_id",
        "day",
        start.alias("day_start"),
        end.alias("day_end"),
        hours_between(start, end).alias("hours"),
    )


def local_day_lengths(cities: DataFrame, first_day, last_day) -> DataFrame:
    """(timezone, day, hours) for every distinct city zone and day in [first_day, last_day]."""
    zones = cities.select("timezone").distinct()
    days = zones.select(
        "timezone",
        F.explode(
            F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    )
    start, end = day_bounds("day", F.col("timezone"))
    return days.select("timezone", "day", hours_between(start, end).alias("hours"))


def clock_change_days(cities: DataFrame, first_day, last_day) -> DataFrame:
    """Days whose local length differs from 24 hours, per city zone."""
    return local_day_lengths(cities, first_day, last_day).where(F.col("hours") != 24)


def latest_attempts(load_requests: DataFrame) -> DataFrame:
    """Per (location_id, job, as_of): the latest attempt's fields plus group stats.

    Adds ``attempts`` (rows in the group), ``max_attempt`` and the latest
    row's ``status``, ``request_id``, ``requested_at`` and ``days``.  A single
    aggregate with ``max_by`` keeps partial aggregation, so even a group with
    very many retries is reduced map-side.
    """
    order = F.struct("requested_at", "request_id")
    return load_requests.groupBy(*REQUEST_GROUP).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("attempt").alias("max_attempt"),
        F.max_by(F.struct("status", "request_id", "requested_at", "days"), order).alias("_last"),
    ).select(
        *REQUEST_GROUP,
        "attempts",
        "max_attempt",
        F.col("_last.status").alias("last_status"),
        F.col("_last.request_id").alias("last_request_id"),
        F.col("_last.requested_at").alias("last_requested_at"),
        F.col("_last.days").alias("days"),
    )


def request_outcomes(load_requests: DataFrame) -> DataFrame:
    """Per (job, final_status): groups, attempts, retried groups and the largest attempt."""
    latest = latest_attempts(load_requests).withColumn(
        "final_status", F.coalesce("last_status", F.lit("stopped"))
    )
    return latest.groupBy("job", "final_status").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("attempts").alias("attempts"),
        F.count(F.when(F.col("attempts") > 1, F.lit(1))).alias("retried"),
        F.max("max_attempt").cast("int").alias("max_attempt"),
    )


def unfinished_requests(load_requests: DataFrame) -> DataFrame:
    """Groups whose latest attempt stopped (NULL status), failed or timed out.

    Columns: location_id, job, as_of, first_day, last_day, attempts,
    last_status, last_requested_at.
    """
    latest = latest_attempts(load_requests)
    unfinished = latest.where(
        F.col("last_status").isNull() | ~F.col("last_status").isin(*DONE_STATUSES)
    )
    first, last = trailing_days("as_of", F.col("days"))
    return unfinished.select(
        *REQUEST_GROUP,
        first.alias("first_day"),
        last.alias("last_day"),
        "attempts",
        "last_status",
        "last_requested_at",
    )


def requested_station_days(load_requests: DataFrame, stations: DataFrame, source: str | None = "csv",
                           jobs: tuple[str, ...] = ("daily", "backfill")) -> DataFrame:
    """(location_id, day, request_id) for every day named by a request of the given jobs.

    Only stations whose source is ``source`` are kept (all when None).
    """
    reqs = load_requests.where(F.col("job").isin(*jobs))
    if source is not None:
        reqs = reqs.join(
            stations.where(F.col("source") == source).select("location_id"), "location_id", "left_semi"
        )
    first, last = trailing_days("as_of", F.col("days"))
    return reqs.select(
        "location_id",
        "request_id",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("day"),
    )


def missing_station_days(requested: DataFrame, present: DataFrame) -> DataFrame:
    """Requested (location_id, day) pairs with no usable data, with the number of requests naming them."""
    counts = requested.groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("requests"))
    return counts.join(present.select("location_id", "day").distinct(), ["location_id", "day"], "left_anti")


def default_as_of(spark: SparkSession, load_requests: DataFrame, blocks: DataFrame, stations: DataFrame,
                  job: str = "daily", source: str | None = None) -> dt.date | None:
    """The as_of whose requests of ``job`` (for stations of ``source``) have the most blocks.

    Earliest on ties; one scalar comes back to the driver.
    """
    reqs = load_requests.where(F.col("job") == job)
    if source is not None:
        reqs = reqs.join(stations.where(F.col("source") == source).select("location_id"), "location_id", "left_semi")
    counts = (
        blocks.select("request_id")
        .join(reqs.select("request_id", "as_of"), "request_id")
        .groupBy("as_of")
        .count()
        .orderBy(F.col("count").desc(), F.col("as_of").asc())
        .first()
    )
    return counts["as_of"] if counts else None


def latest_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
