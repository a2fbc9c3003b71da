"""Station and city lookups.

``locations`` and ``cities`` are dimension tables (hundreds to thousands of
rows).  Joins against them are left to Catalyst and adaptive execution, which
broadcast them only when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_cities(locations: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per station: location_id, source, city_id, ciudad (label), slug, timezone."""
    return locations.select("location_id", "city_id", "source", "request_tz").join(
        cities.select(
            "city_id",
            F.col("label").alias("ciudad"),
            "slug",
            "timezone",
        ),
        "city_id",
        "left",
    )


def tag_location(df: DataFrame, stations: DataFrame, how: str = "left") -> DataFrame:
    """Add ``ciudad``, the label of each row's station city (by ``location_id``).

    ``how='left'`` keeps rows of unknown stations with a NULL label;
    ``how='inner'`` drops them.
    """
    return df.join(stations.select("location_id", "ciudad"), "location_id", how)


def label_constant(df: DataFrame, label: str) -> DataFrame:
    """Tag every row with one constant city label."""
    return df.withColumn("ciudad", F.lit(label))
