"""Filling a station's lost hours from the nearest station of its city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.timefn import utc_day
from meteolake.schema import MEASURES

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance along the surface between two points given in degrees."""

    def half_sine(one: str, two: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(one) - F.col(two)) / 2), 2)

    chord = half_sine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def neighbours_by_distance(locations: DataFrame) -> DataFrame:
    """(location_id, neighbours): the other stations of its city, nearest first, then by id."""
    place = ["location_id", "latitude", "longitude"]
    one, two = locations.select("city_id", *place), locations.select("city_id", *(F.col(c).alias(f"other_{c}") for c in place))
    pairs = one.join(two, "city_id").where("location_id <> other_location_id")
    away = great_circle_km("latitude", "longitude", "other_latitude", "other_longitude")
    ranked = F.array_sort(F.collect_list(F.struct(away.alias("km"), F.col("other_location_id").alias("id"))))
    return pairs.groupBy("location_id").agg(F.transform(ranked, lambda n: n["id"]).alias("neighbours"))


def wanted_station_days(trusted: DataFrame, load_requests: DataFrame, locations: DataFrame) -> DataFrame:
    """(location_id, day) of known stations that have a trusted row or were asked for by a load."""
    asked = load_requests.where(F.col("job").isin("daily", "backfill") & (F.col("days") > 0)).select(
        "location_id", F.explode(F.sequence(F.date_sub("as_of", F.col("days")), F.date_sub("as_of", F.lit(1)))).alias("day")
    )
    days = trusted.select("location_id", utc_day("hour").alias("day")).union(asked).distinct()
    return days.join(locations.select("location_id"), "location_id", "left_semi")


def complete_station_hours(trusted: DataFrame, load_requests: DataFrame, locations: DataFrame, cities: DataFrame) -> DataFrame:
    """All 24 UTC hours of every wanted station-day, lost ones filled from a donor.

    The donor of an hour is the nearest other station of the city that has a
    trusted row for it (of equally near ones the smallest id); filled hours never
    serve as donors.  ``donor_id`` is the station itself where it has a row,
    and null, like the measures, where the whole city has none.

    Distances are worked out once per pair of stations of a city.  For each
    city and hour the stations with a row are gathered into one list, so a
    lost hour meets that list and not a row for every possible donor.
    """
    stations = locations.join(cities.select("city_id", F.col("label").alias("ciudad")), "city_id", "left").select("location_id", "city_id", "ciudad")
    held = trusted.where(F.col("hour") == F.date_trunc("hour", "hour")).select("location_id", "hour", *MEASURES)
    days = wanted_station_days(trusted, load_requests, locations)
    start = F.to_timestamp(F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit(" 00:00:00+00:00")))
    grid = days.select("location_id", F.explode(F.sequence(start, start + F.expr("INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = grid.join(stations, "location_id")

    present = held.join(stations, "location_id").groupBy("city_id", "hour").agg(F.collect_list("location_id").alias("present"))
    lost = grid.join(held.select("location_id", "hour"), ["location_id", "hour"], "left_anti")
    options = lost.join(present, ["city_id", "hour"], "left").join(neighbours_by_distance(locations), "location_id", "left")
    # The result keeps the order of the first list.
    nearest = F.get(F.array_intersect("neighbours", "present"), F.lit(0)).alias("donor_id")
    filled = options.select("location_id", "hour", "ciudad", nearest)
    own = held.join(stations, "location_id")  # a day with a trusted row is always wanted
    given = held.withColumnRenamed("location_id", "donor_id")
    kept = own.select("location_id", "hour", "ciudad", F.col("location_id").alias("donor_id"), *MEASURES)
    return kept.union(filled.join(given, ["donor_id", "hour"], "left").select("location_id", "hour", "ciudad", "donor_id", *MEASURES))
