"""Forecast API response blocks: positional arrays -> typed hourly rows.

A block holds an hourly axis (start, end exclusive, step, in epoch seconds),
the names of the requested variables and one array per variable.  Decoding
explodes the axis and picks element j of the array whose position names each
measure.  Everything stays in built-in array expressions; the per-block name
lookup is done once per block, before the explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.parsing import finite_or_null
from meteolake.functions.timefn import epoch_to_timestamp
from meteolake.schema import DECODED_COLUMNS, MEASURES

# Columns that make two deliveries the same response.
RESPONSE_KEY = [
    "request_id",
    "location_id",
    "start_s",
    "end_s",
    "step_s",
    "utc_offset_s",
    "variables",
    "series",
]


def hour_count():
    """Number of axis positions start + j*step below end (0 for an empty axis)."""
    span = F.col("end_s") - F.col("start_s")
    return (
        F.when((span > 0) & (F.col("step_s") > 0), F.ceil(span / F.col("step_s")))
        .otherwise(F.lit(0))
        .cast("int")
    )


def time_axis(blocks: DataFrame) -> DataFrame:
    """(block_id, pos, ts) for every axis position; empty axes give no rows."""
    with_h = blocks.select("block_id", "start_s", "step_s", hour_count().alias("h")).where(F.col("h") > 0)
    exploded = with_h.select(
        "block_id", "start_s", "step_s", F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("pos")
    )
    return exploded.select(
        "block_id",
        "pos",
        epoch_to_timestamp(F.col("start_s") + F.col("pos").cast("long") * F.col("step_s")).alias("ts"),
    )


def epoch_bounds(blocks: DataFrame) -> DataFrame:
    """(block_id, start_ts, end_ts): the block bounds as UTC instants."""
    return blocks.select(
        "block_id",
        epoch_to_timestamp("start_s").alias("start_ts"),
        epoch_to_timestamp("end_s").alias("end_ts"),
    )


def arrays_match_axis():
    """True when every array of the block has one element per axis position."""
    return F.forall("series", lambda a: F.size(a) == hour_count())


def decodable():
    """True when every variable has an array and every array fits the axis."""
    return arrays_match_axis() & ((F.size("series") >= F.size("variables")) | (hour_count() == 0))


def decode_blocks(blocks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per block and hour with the 22 named measures.

    Blocks that lack an array or whose arrays do not all match the axis length
    decode to nothing (see :func:`invalid_blocks`); absent variables, NaN and infinities give
    NULL.  Columns listed in ``keep`` (such as ``received_at``) are carried.
    """
    keep = keep or []
    positions = [F.array_position("variables", m).cast("int").alias(f"_p_{m}") for m in MEASURES]
    valid = blocks.select(
        "block_id",
        "request_id",
        "location_id",
        "start_s",
        "step_s",
        "series",
        *keep,
        hour_count().alias("_h"),
        decodable().alias("_ok"),
        *positions,
    ).where(F.col("_ok") & (F.col("_h") > 0))
    exploded = valid.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_h") - 1)))
    series = F.col("series")
    measures = [
        F.when(
            F.col(f"_p_{m}") > 0,
            finite_or_null(F.element_at(F.element_at(series, F.col(f"_p_{m}")), F.col("_j") + 1)),
        ).alias(m)
        for m in MEASURES
    ]
    hour = epoch_to_timestamp(F.col("start_s") + F.col("_j").cast("long") * F.col("step_s")).alias("hour")
    return exploded.select("block_id", "request_id", "location_id", hour, *measures, *keep).select(
        *DECODED_COLUMNS, *keep
    )


def invalid_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that lack an array or have one of another length than the axis: (block_id, hours, lengths)."""
    return blocks.select(
        "block_id",
        hour_count().alias("hours"),
        F.transform("series", lambda a: F.size(a)).alias("lengths"),
        decodable().alias("_ok"),
    ).where(~F.col("_ok")).drop("_ok")


def content_print(key: list[str] = RESPONSE_KEY):
    """128 bits that stand for the columns ``key`` of a block; NaN equals NaN and -0.0 equals 0.0."""
    plain = [F.transform(c, lambda a: F.transform(a, lambda x: x + F.lit(0.0))) if c == "series" else F.col(c) for c in key]
    return F.struct(F.xxhash64(*plain).alias("one"), F.xxhash64(F.lit(1), *reversed(plain)).alias("two"))


def first_deliveries(blocks: DataFrame, key: list[str] = RESPONSE_KEY) -> DataFrame:
    """(block_id, first): for each block the smallest id among those with the same content.

    Blocks meet by a fingerprint, so arrays take no part in shuffles by
    content; those that meet are then compared in full.
    """
    prints = blocks.select("block_id", content_print(key).alias("print"))
    met = prints.join(prints.groupBy("print").agg(F.min("block_id").alias("first")), "print").select("block_id", "first")
    again = met.where("block_id <> first")
    one = blocks.select("block_id", F.struct(*key).alias("one"))
    two = blocks.select(F.col("block_id").alias("first"), F.struct(*key).alias("two"))
    # Written as a search in a list, because a plain equality would become a key of the join.
    same = again.join(one, "block_id").join(two, "first").where(F.array_contains(F.array("one"), F.col("two"))).select("block_id", "first")
    return blocks.select("block_id").join(same, "block_id", "left").select("block_id", F.coalesce("first", "block_id").alias("first"))


def response_classes(blocks: DataFrame) -> DataFrame:
    """One row per class of identical deliveries: block_id (smallest), request_id, copies, first_received.

    Equality covers the whole response; NaN equals NaN.
    """
    named = blocks.select("block_id", "request_id", "received_at").join(first_deliveries(blocks), "block_id")
    return named.groupBy(F.col("first").alias("block_id"), "request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"),
    )


def block_integrity(blocks: DataFrame) -> DataFrame:
    """Per block: hours, arrays, short, nan_values and duplicate_of.

    ``duplicate_of`` is the smallest other block with the same request,
    axis, variables and series, when it is smaller than this block.
    """
    first = first_deliveries(blocks, ["request_id", "start_s", "end_s", "step_s", "variables", "series"])
    checked = blocks.select(
        "block_id",
        hour_count().alias("hours"),
        F.size("series").cast("int").alias("arrays"),
        (~arrays_match_axis()).alias("short"),
        F.aggregate(
            "series",
            F.lit(0).cast("long"),
            lambda acc, a: acc + F.size(F.filter(a, lambda x: F.isnan(x))).cast("long"),
        ).alias("nan_values"),
    )
    joined = checked.join(first, "block_id")
    return joined.select(
        "block_id",
        "hours",
        "arrays",
        "short",
        "nan_values",
        F.when(F.col("first") < F.col("block_id"), F.col("first")).alias("duplicate_of"),
    )


def latest_per_station_hour(decoded: DataFrame) -> DataFrame:
    """One decoded row per (location_id, hour): latest received_at, then greatest block_id."""
    w = Window.partitionBy("location_id", "hour").orderBy(
        F.col("received_at").desc(), F.col("block_id").desc()
    )
    return decoded.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
