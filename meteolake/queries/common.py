"""Shared inputs of the named queries: tables, stations and default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.stations import station_cities
from meteolake.operators.trusted import trusted_rows
from meteolake.session import configure
from meteolake.sources.tables import read_table

# Default pair of cities compared by the daily comparison table, by exact label.
CITY_A = "Valdoria"
CITY_B = "Kettleford"
LABELS = (CITY_A, CITY_B)
CODES = ("a", "b")


class Tables:
    """Lazy access to the tables of one deployment folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = configure(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def stations(self) -> DataFrame:
        return station_cities(self.locations, self.cities)

    def trusted(self, labels: tuple[str, ...] | None = None) -> DataFrame:
        """Trusted rows of all cities, or only of those with the given labels."""
        stations = self.stations()
        return trusted_rows(self.raw_lines, stations.where(F.col("ciudad").isin(*labels)) if labels else stations)


def busiest_day(df: DataFrame, ts_column: str) -> object:
    """The UTC day with the most rows (earliest on ties), or None for no rows.

    Only one scalar comes back to the driver.
    """
    row = (
        df.where(F.col(ts_column).isNotNull())
        .groupBy(F.to_date(ts_column).alias("d"))
        .count()
        .orderBy(F.col("count").desc(), F.col("d").asc())
        .select("d")
        .first()
    )
    return row[0] if row else None
