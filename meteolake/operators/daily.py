"""Daily aggregates of trusted hourly rows.

All daily means are exact: the aggregate keeps a DECIMAL sum of micro-units
and a count per measure (see ``meteolake.functions.exact``), so partial
aggregation runs map-side, a hot city or day is pre-reduced before the
shuffle, and rounding is the same however rows are partitioned.

The wide two-city comparison is computed in two steps, as the plan shape
recommends: aggregate by (day, city) first (buffer width independent of the
number of cities, one exchange), then widen that tiny result by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.exact import lit, micro_sum, q, rounded_mean, rounded_mean_difference
from meteolake.schema import MEASURE_LEADS, MEASURES, TEMPERATURE, Family, wide_name


def _sum_name(m: str) -> str:
    return f"_s__{m}"


def _cnt_name(m: str) -> str:
    return f"_n__{m}"


def exact_parts(keys: Sequence[str | Column], df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per group: n (rows) and, per measure, its exact micro-unit sum and count."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for m in measures:
        aggs += [micro_sum(q(m)).alias(_sum_name(m)), F.expr(f"count({q(m)})").alias(_cnt_name(m))]
    return df.groupBy(*keys).agg(*aggs)


def finish_means(parts: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rounded 2-decimal means from the output of :func:`exact_parts`."""
    return parts.select(
        *keys,
        "n",
        *[rounded_mean(q(_sum_name(m)), q(_cnt_name(m))).alias(m) for m in measures],
    )


def daily_means(trusted: DataFrame) -> DataFrame:
    """One row per (fecha, ciudad): n and the 22 rounded means, every city."""
    keys = ["fecha", "ciudad"]
    return finish_means(exact_parts(keys, trusted), keys)


def station_daily_means(trusted: DataFrame) -> DataFrame:
    """One row per (location_id, fecha): ciudad, n and the 22 rounded means."""
    keys = ["location_id", "fecha", "ciudad"]
    return finish_means(exact_parts(keys, trusted), keys).select(
        "location_id", "fecha", "ciudad", "n", *MEASURES
    )


def split_by_location(
    trusted: DataFrame,
    labels: tuple[str, str],
    codes: tuple[str, str] = ("a", "b"),
    keep: Sequence[str] = ("location_id", "hour", "fecha", "ciudad"),
) -> DataFrame:
    """Spread each row's measures into per-city columns (``temp_a_pd1`` ...).

    A column equals the row's measure when its city is that column's city and
    is NULL otherwise; the row count is unchanged.
    """
    spread = [
        F.expr(f"CASE WHEN ciudad = {lit(label)} THEN {q(m)} END").alias(wide_name(f, code, k))
        for label, code in zip(labels, codes)
        for f, k, m in MEASURE_LEADS
    ]
    return trusted.select(*keep, *spread)


def refined_daily(
    trusted: DataFrame,
    labels: tuple[str, str],
    codes: tuple[str, str] = ("a", "b"),
    difference: str = "means",
) -> DataFrame:
    """The 46-column daily comparison of two cities, sorted by fecha.

    ``difference='means'`` gives the difference of the two cities' unrounded
    daily mean temperatures; ``'rowwise'`` the mean of per-row differences,
    which is NULL whenever every row belongs to a single city.
    """
    two = trusted.where(F.col("ciudad").isin(*labels))
    parts = exact_parts(["fecha", "ciudad"], two)
    widened = []
    for label, code in zip(labels, codes):
        for m in MEASURES:
            for name in (_sum_name(m), _cnt_name(m)):
                widened.append(
                    F.expr(f"max(CASE WHEN ciudad = {lit(label)} THEN {q(name)} END)").alias(f"{name}__{code}")
                )
    wide = parts.groupBy("fecha").agg(*widened)

    out = [F.col("fecha")]
    for code in codes:
        for f, k, m in MEASURE_LEADS:
            out.append(
                rounded_mean(q(f"{_sum_name(m)}__{code}"), q(f"{_cnt_name(m)}__{code}")).alias(
                    wide_name(f, code, k, "avg_")
                )
            )
    t = TEMPERATURE.base
    a, b = codes
    if difference == "means":
        diff = rounded_mean_difference(
            q(f"{_sum_name(t)}__{a}"),
            q(f"{_cnt_name(t)}__{a}"),
            q(f"{_sum_name(t)}__{b}"),
            q(f"{_cnt_name(t)}__{b}"),
        )
        result = wide.select(*out, diff.alias("diferencia_temp"))
    elif difference == "rowwise":
        rowwise = location_difference_rowwise(trusted, labels, codes)
        result = wide.select(*out).join(rowwise, "fecha", "left")
    else:
        raise ValueError(f"unknown difference mode {difference!r}")
    return result.orderBy("fecha")


def location_difference(
    trusted: DataFrame, labels: tuple[str, str], measure: str = TEMPERATURE.base
) -> DataFrame:
    """Per day on which either city has rows: round(mean_a - mean_b, 2), NULL if one is absent."""
    a, b = labels
    two = trusted.where(F.col("ciudad").isin(a, b))
    in_a = f"CASE WHEN ciudad = {lit(a)} THEN {q(measure)} END"
    in_b = f"CASE WHEN ciudad = {lit(b)} THEN {q(measure)} END"
    parts = two.groupBy("fecha").agg(
        micro_sum(in_a).alias("sa"),
        F.expr(f"count({in_a})").alias("na"),
        micro_sum(in_b).alias("sb"),
        F.expr(f"count({in_b})").alias("nb"),
    )
    return parts.select("fecha", rounded_mean_difference("sa", "na", "sb", "nb").alias("diferencia_temp"))


def location_difference_rowwise(
    trusted: DataFrame, labels: tuple[str, str], codes: tuple[str, str] = ("a", "b")
) -> DataFrame:
    """Per day: rounded mean over rows of (temp_a - temp_b), skipping rows missing either side."""
    spread = split_by_location(trusted.where(F.col("ciudad").isin(*labels)), labels, codes)
    a_col = wide_name(TEMPERATURE, codes[0], 0)
    b_col = wide_name(TEMPERATURE, codes[1], 0)
    d = f"{q(a_col)} - {q(b_col)}"
    parts = spread.groupBy("fecha").agg(micro_sum(d).alias("s"), F.expr(f"count({d})").alias("c"))
    return parts.select("fecha", rounded_mean("s", "c").alias("diferencia_temp"))


def city_vs_reference(trusted: DataFrame, reference: str, measure: str = TEMPERATURE.base) -> DataFrame:
    """Per (fecha, ciudad) of every other city: rounded mean difference from the reference city.

    Only days on which the reference city has rows are listed.  The per-day
    reference aggregate is joined back to the per-(day, city) aggregate, both
    tiny compared with the trusted rows.
    """
    per_city = trusted.groupBy("fecha", "ciudad").agg(
        micro_sum(q(measure)).alias("s"), F.expr(f"count({q(measure)})").alias("c")
    )
    ref = per_city.where(F.col("ciudad") == reference).select(
        "fecha", F.col("s").alias("sr"), F.col("c").alias("cr")
    )
    others = per_city.where(F.col("ciudad") != reference)
    return others.join(ref, "fecha", "inner").select(
        "fecha",
        "ciudad",
        rounded_mean_difference("s", "c", "sr", "cr").alias("diferencia_temp"),
    )


def compare_locations(refined: DataFrame, family: Family = TEMPERATURE, codes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Chart selection: fecha, both cities' base mean of a family, and the difference.

    Columns that are absent (another family, or no difference column) are
    skipped rather than failing.
    """
    wanted = [wide_name(family, c, 0, "avg_") for c in codes] + ["diferencia_temp"]
    present = [c for c in wanted if c in refined.columns]
    return refined.select("fecha", *present)


def lead_history(refined: DataFrame, family: Family = TEMPERATURE, code: str = "a") -> DataFrame:
    """Chart selection: fecha plus the base and lead means of one family and city."""
    prefix = wide_name(family, code, 0, "avg_")
    cols = [c for c in refined.columns if c == prefix or c.startswith(prefix + "_pd")]
    return refined.select("fecha", *cols)


def order_by_day(df: DataFrame, column: str = "fecha") -> DataFrame:
    """Rows in ascending day order."""
    return df.orderBy(column)
