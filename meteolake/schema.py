"""Measure names, families and fixed column lists shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Family:
    """A measure family: a base column plus its earlier-run forecast columns.

    ``stem`` is the short name used in the wide daily comparison table and
    ``max_lead`` the number of earlier runs requested from the service.
    """

    name: str
    base: str
    stem: str
    max_lead: int

    def column(self, lead: int) -> str:
        return self.base if lead == 0 else f"{self.base}_previous_day{lead}"

    @property
    def columns(self) -> list[str]:
        return [self.column(k) for k in range(self.max_lead + 1)]


# The three families in their standard order: temperature (deg C, 5 earlier
# runs), wind speed at 10 m (km/h, 7 earlier runs) and rain (mm, 7 earlier runs).
TEMPERATURE = Family("temperature", "temperature_2m", "temp", 5)
WIND = Family("wind", "wind_speed_10m", "viento", 7)
RAIN = Family("rain", "rain", "rain", 7)
FAMILIES: tuple[Family, ...] = (TEMPERATURE, WIND, RAIN)

# The 22 measures in standard order, as written in every raw header.
MEASURES: list[str] = [c for f in FAMILIES for c in f.columns]

# (family, lead, column) for every measure, lead 0 being the base column.
MEASURE_LEADS: list[tuple[Family, int, str]] = [
    (f, k, f.column(k)) for f in FAMILIES for k in range(f.max_lead + 1)
]

# Raw CSV header: 'date' followed by the 22 measures.
RAW_COLUMNS: list[str] = ["date", *MEASURES]
RAW_HEADER: str = ",".join(RAW_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"

# Trusted zone: one typed row per station and hour.
TRUSTED_COLUMNS: list[str] = ["fecha", "hour", "location_id", "ciudad", *MEASURES]
TRUSTED_SCHEMA = T.StructType(
    [
        T.StructField("fecha", T.DateType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("ciudad", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
    ]
)

# The 24 columns kept by the projection step (day, 22 measures, city).
PROJECTED_COLUMNS: list[str] = ["fecha", *MEASURES, "ciudad"]

# Relational weather table: the declared 23 columns (a zone-less UTC hour
# and 22 single-precision measures), plus the station and load time that a
# multi-station table carries.
TABLE_DECLARED_COLUMNS: list[str] = ["date", *MEASURES]
TABLE_COLUMNS: list[str] = ["location_id", "date", *MEASURES, "loaded_at"]
TABLE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        *[T.StructField(m, T.FloatType()) for m in MEASURES],
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# The declared 23-column weather table (hour and measures only).
TABLE_DECLARED_SCHEMA = T.StructType(
    [T.StructField("date", T.TimestampNTZType())] + [T.StructField(m, T.FloatType()) for m in MEASURES]
)

# Decoded API blocks: one row per block and hour.
DECODED_COLUMNS: list[str] = ["block_id", "request_id", "location_id", "hour", *MEASURES]


def wide_name(family: Family, code: str, lead: int, prefix: str = "") -> str:
    """Name of a per-city column in the wide comparison: ``temp_a_pd3``."""
    name = f"{prefix}{family.stem}_{code}"
    return name if lead == 0 else f"{name}_pd{lead}"


def refined_columns(codes: tuple[str, str] = ("a", "b")) -> list[str]:
    """The 46 refined columns: day, 22 means per city, temperature difference."""
    cols = ["fecha"]
    for code in codes:
        cols += [wide_name(f, code, k, "avg_") for f, k, _ in MEASURE_LEADS]
    return [*cols, "diferencia_temp"]


def refined_schema(codes: tuple[str, str] = ("a", "b")) -> T.StructType:
    names = refined_columns(codes)
    return T.StructType(
        [T.StructField("fecha", T.DateType())]
        + [T.StructField(n, T.DoubleType()) for n in names[1:]]
    )
