"""Probability of rain a day ahead, learnt from how earlier forecasts turned out."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.schema import RAIN

#: Weight, in hours, of the broader rate that a rarely seen forecast pattern leans on.
PRIOR_HOURS = 20


def rain_probability(trusted: DataFrame, split_day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """(location_id, hour, rained, p_rain) for every row from ``split_day`` on.

    The seven earlier forecasts of an hour each say rain or no rain.  The
    share of rainy hours that followed each such pattern before ``split_day``
    is the probability; rare patterns lean on the share for the latest
    forecast alone, and that on the share of all hours.  Without earlier rows
    it is 0.5.  There are 128 patterns at any size of input, so their counts are
    gathered on the driver.
    """
    pattern = F.concat(*((F.col(c) > 0).cast("int").cast("string") for c in RAIN.columns[1:])).alias("pattern")
    rows = trusted.select("fecha", "location_id", "hour", (F.col(RAIN.base) > 0).alias("rained"), pattern)
    past = rows.where(F.col("fecha") < F.lit(split_day))
    seen = past.groupBy("pattern").agg(F.count("*").alias("n"), F.sum(F.col("rained").cast("int")).alias("rainy")).collect()
    chances = pattern_chances({row["pattern"]: (row["rainy"], row["n"]) for row in seen})
    table = trusted.sparkSession.createDataFrame(list(chances.items()), "pattern string, p_rain double")
    later = rows.where(F.col("fecha") >= F.lit(split_day))
    return later.join(F.broadcast(table), "pattern").select("location_id", "hour", "rained", "p_rain")


def pattern_chances(seen: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Probability of rain after every pattern, from (rainy hours, hours) of those seen."""

    def total(begin: str) -> tuple[int, int]:
        found = [count for pattern, count in seen.items() if pattern.startswith(begin)]
        return sum(rainy for rainy, _ in found), sum(n for _, n in found)

    def leaning(count: tuple[int, int], broader: float) -> float:
        return (count[0] + PRIOR_HOURS * broader) / (count[1] + PRIOR_HOURS)

    rainy, n = total("")
    share = rainy / n if n else 0.5
    by_last = {last: leaning(total(last), share) for last in "01"}
    patterns = map("".join, product("01", repeat=RAIN.max_lead))
    return {p: leaning(seen.get(p, (0, 0)), by_last[p[0]]) for p in patterns}
