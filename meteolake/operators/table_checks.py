"""Checks on the keyless weather table: repeated hours, gap filling and drift from exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.parsing import finite_or_null
from meteolake.functions.timefn import utc_wall_time, wall_time_as_utc
from meteolake.plans.ingest import hour_grid
from meteolake.schema import MEASURES

KEY = ["location_id", "date"]


def _all(conds):
    return reduce(lambda a, b: a & b, conds)


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


def _agreement_aggs() -> list:
    """Per measure: non-null count, min and max (NaN sorts above every number)."""
    aggs = []
    for m in MEASURES:
        aggs += [F.count(m).alias(f"_c_{m}"), F.min(m).alias(f"_lo_{m}"), F.max(m).alias(f"_hi_{m}")]
    return aggs


def _rows_agree(copies: str) -> F.Column:
    """True when every measure is NULL in all rows or equal (NaN equal to NaN) in all rows."""
    return _all(
        [
            (F.col(f"_c_{m}") == 0) | ((F.col(f"_c_{m}") == F.col(copies)) & (F.col(f"_lo_{m}") == F.col(f"_hi_{m}")))
            for m in MEASURES
        ]
    )


def duplicate_hours(table: DataFrame) -> DataFrame:
    """Station-hours stored more than once: copies, identical, first_loaded, last_loaded.

    Keys are counted first; measures are compared only for the few that repeat.
    """
    dated = table.where(F.col("date").isNotNull())
    counted = dated.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    repeated = counted.where(F.col("copies") > 1)
    groups = dated.drop("loaded_at").join(repeated, KEY).groupBy(*repeated.columns).agg(*_agreement_aggs())
    return groups.select(
        *KEY, "copies", _rows_agree("copies").alias("identical"), "first_loaded", "last_loaded"
    )


def fill_hour_gaps(table: DataFrame, requested: DataFrame) -> DataFrame:
    """Pad each requested (location_id, day) to its 24 UTC hours.

    Each grid hour is joined to every table row of that station and hour
    (repeated rows stay repeated); hours without a row get one row with all
    measures NULL.  No interpolation.
    """
    grid = hour_grid(requested.select("location_id", "day").distinct(), zoned=False)
    rows = table.where(F.col("date").isNotNull()).select("location_id", "date", *MEASURES)
    return grid.join(rows, ["location_id", "date"], "left").select("location_id", "date", *MEASURES)


def latest_table_hours(table: DataFrame) -> DataFrame:
    """Per (location_id, date): the values of the latest-loaded rows and whether those rows disagree."""
    w = Window.partitionBy(*KEY)
    latest = (
        table.where(F.col("date").isNotNull())
        .withColumn("_last", F.max("loaded_at").over(w))
        .where(F.col("loaded_at") == F.col("_last"))
    )
    agg = latest.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"), *_agreement_aggs())
    return agg.select(
        *KEY,
        (~_rows_agree("_n")).alias("ambiguous"),
        *[F.col(f"_lo_{m}").alias(m) for m in MEASURES],
    )


def export_drift(file_rows: DataFrame, table: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per (location_id, fecha) on either side: file hours, table hours and hours that disagree.

    ``file_rows`` are trusted rows of table stations (exports read back);
    the table side keeps, per hour, its latest-loaded value.  A hour on both
    sides differs when a measure differs by more than ``tolerance``, the
    table value is NULL or NaN, or the latest table rows disagree.
    """
    files = file_rows.select(
        "location_id",
        utc_wall_time("hour").alias("date"),
        *[F.col(m).alias(f"f_{m}") for m in MEASURES],
        F.lit(True).alias("_in_file"),
    )
    tab = latest_table_hours(table).select(
        "location_id", "date", "ambiguous", *[F.col(m).alias(f"t_{m}") for m in MEASURES], F.lit(True).alias("_in_table")
    )
    both = files.join(tab, KEY, "full_outer")
    differs = F.col("ambiguous") | _any(
        [
            finite_or_null(F.col(f"t_{m}").cast("double")).isNull()
            | (F.abs(F.col(f"f_{m}") - F.col(f"t_{m}").cast("double")) > F.lit(tolerance))
            for m in MEASURES
        ]
    )
    on_both = F.col("_in_file").isNotNull() & F.col("_in_table").isNotNull()
    return both.groupBy("location_id", F.to_date("date").alias("fecha")).agg(
        F.count("_in_file").cast("int").alias("file_hours"),
        F.count("_in_table").cast("int").alias("table_hours"),
        F.count(F.when(on_both & differs, F.lit(1))).cast("int").alias("differing"),
    )


def table_as_hourly(table: DataFrame) -> DataFrame:
    """Table rows with a date as hourly rows: hour as an instant, measures as DOUBLE (NaN -> NULL)."""
    return table.where(F.col("date").isNotNull()).select(
        "location_id",
        wall_time_as_utc("date").alias("hour"),
        *[finite_or_null(F.col(m).cast("double")).alias(m) for m in MEASURES],
    )
