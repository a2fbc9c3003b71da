"""The trusted hourly rows: one typed, complete row per station and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.timefn import utc_day
from meteolake.operators.raw import complete_lines, latest_per_station_hour
from meteolake.schema import MEASURES, TRUSTED_COLUMNS

# Where each trusted row came from; kept in the zone so that later files can
# be merged with the same choice rule as a full rebuild.
PROVENANCE = ["src_landed_at", "src_path", "src_line_no"]


def trusted_with_provenance(raw_lines: DataFrame, stations: DataFrame, unusual: DataFrame | None = None) -> DataFrame:
    """Trusted rows plus the landing time, path and line number of the chosen line."""
    known = _known(stations)
    return _tagged(latest_per_station_hour(complete_lines(raw_lines, known, unusual)), known)


def trusted_candidates(raw_lines: DataFrame, stations: DataFrame, unusual: DataFrame | None = None) -> DataFrame:
    """Every line as a trusted row with its provenance, before one is chosen per station-hour.

    Only rows with the flag ``complete`` can be chosen.  Filter on it once the
    rows are stored: before that, each measure would be parsed again.
    """
    known = _known(stations)
    return _tagged(complete_lines(raw_lines, known, unusual), known, "complete")


def _known(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("ciudad").isNotNull()).select("location_id", "ciudad")


def _tagged(lines: DataFrame, known: DataFrame, *more: str) -> DataFrame:
    return lines.join(known, "location_id", "inner").select(
        utc_day("hour").alias("fecha"),
        "hour",
        "location_id",
        "ciudad",
        *MEASURES,
        F.col("landed_at").alias("src_landed_at"),
        F.col("path").alias("src_path"),
        F.col("line_no").alias("src_line_no"),
        *more,
    )


def trusted_rows(raw_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean raw lines into trusted rows.

    Files with a non-standard header are rejected whole; lines with a wrong
    field count, an unparseable instant or any missing measure are dropped;
    per (location_id, hour) the line of the latest landed file wins (then the
    greatest path and line number); stations unknown to ``stations`` are
    dropped and the rest are tagged with their city label.

    Plan: the per-file table (headers, landing times, wanted stations) is made
    without moving data lines and joined to them once, by path; then one
    shuffle by (location_id, hour) for the choice.
    """
    return trusted_with_provenance(raw_lines, stations).select(*TRUSTED_COLUMNS)
