"""Exact decimal means and half-away-from-zero rounding.

Daily means are published rounded to 2 decimals.  Averaging doubles and then
rounding makes the last digit depend on summation order (and so on
partitioning), and binary ties such as 1.005 round the wrong way.  Instead
every value is taken to 6 decimals as an integer count of micro-units, the
micro-units are summed exactly as DECIMAL(38, 0) (no overflow at any
realistic scale), and the rounded mean is derived with integer arithmetic:

    round(S / n, 2) = sign(S) * ((|S| + 5000 n) div (10000 n)) / 100

Values from 1e9 are taken to 6 decimals as text spells them, because a double
no longer holds a million times such a value.  Only values of 1e26 and more
(fill values of broken sensors) do not fit; they are summed as doubles beside
the exact sum.  A double of that size has no digits below a billion, so a mean
that contains one has no decimals to get wrong.

The aggregate buffers are these sums and a count, so Spark keeps the
partial (map-side) hash aggregate and the result is independent of how rows
are split between tasks.

The expressions are written as Spark SQL text (``F.expr``): dozens of them
appear in one query, and SQL text costs one call per expression to build.
Inputs are SQL expressions; plain column names are quoted with :func:`q`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO_PER_UNIT = 1_000_000
EXACT_SUM_TYPE = "DECIMAL(38,0)"
LARGE = "1e26"


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def micro_units_sql(x: str) -> str:
    """SQL: a double taken to 6 decimals, half away from zero, as a whole decimal."""
    spelled = f"CAST(try_cast({x} AS DECIMAL(38,6)) * {MICRO_PER_UNIT} AS {EXACT_SUM_TYPE})"
    return f"CASE WHEN abs({x}) < 1e9 THEN CAST(round(({x}) * 1e6) AS {EXACT_SUM_TYPE}) ELSE {spelled} END"


def micro_sum(x: str) -> Column:
    """Sum of SQL expression ``x`` (an aggregate): exact micro-units, and large values apart."""
    exact = micro_units_sql(f"CASE WHEN abs({x}) < {LARGE} THEN {x} END")
    large = f"CASE WHEN abs({x}) >= {LARGE} THEN {x} END"
    return F.expr(f"named_struct('exact', CAST(sum({exact}) AS {EXACT_SUM_TYPE}), 'large', sum({large}))")


def _double_mean_sql(total: str, count: str) -> str:
    return f"(coalesce(CAST({total}.exact AS DOUBLE), 0D) / 1e6 + coalesce({total}.large, 0D)) / {count}"


def rounded_ratio_sql(num: str, den: str, scale: int = 2, unit: int = MICRO_PER_UNIT) -> str:
    """SQL: round(num / (den * unit), scale) half away from zero, as DOUBLE.

    ``num`` is in micro-units and ``den`` a positive count; NULL when ``den``
    is NULL or 0.  The remainder is taken off before dividing, so the quotient
    is an exact floor (``div`` would end at 64 bits), ties are exact and -0.0
    never appears.
    """
    step = unit // (10**scale)
    half = step // 2
    d = f"CAST({den} AS {EXACT_SUM_TYPE})"
    above, below = f"CAST(abs({num}) + {half} * {d} AS {EXACT_SUM_TYPE})", f"CAST({step} * {d} AS {EXACT_SUM_TYPE})"
    units = f"CAST(({above} - {above} % {below}) / {below} AS {EXACT_SUM_TYPE})"
    return (
        f"CASE WHEN {d} > 0 THEN "
        f"(CASE WHEN {num} < 0 THEN -{units} ELSE {units} END) / {float(10**scale)!r}D END"
    )


def rounded_mean(total: str, count: str, scale: int = 2) -> Column:
    """Rounded mean from a :func:`micro_sum` and a row count (names of columns)."""
    return F.expr(
        f"CASE WHEN {total}.large IS NULL THEN {rounded_ratio_sql(f'{total}.exact', count, scale)} "
        f"ELSE round({_double_mean_sql(total, count)}, {scale}) END"
    )


def rounded_mean_difference(sum_a: str, n_a: str, sum_b: str, n_b: str, scale: int = 2) -> Column:
    """round(S_a/n_a - S_b/n_b, scale) exactly; NULL when either side is empty.

    The difference of unrounded means is the fraction
    (S_a n_b - S_b n_a) / (n_a n_b), rounded once.
    """
    na = f"CAST({n_a} AS {EXACT_SUM_TYPE})"
    nb = f"CAST({n_b} AS {EXACT_SUM_TYPE})"
    num = f"CAST({sum_a}.exact * {nb} - {sum_b}.exact * {na} AS {EXACT_SUM_TYPE})"
    return F.expr(
        f"CASE WHEN {na} > 0 AND {nb} > 0 THEN CASE WHEN {sum_a}.large IS NULL AND {sum_b}.large IS NULL "
        f"THEN {rounded_ratio_sql(num, f'{na} * {nb}', scale)} "
        f"ELSE round({_double_mean_sql(sum_a, n_a)} - {_double_mean_sql(sum_b, n_b)}, {scale}) END END"
    )


def _without_exponent(text: Column) -> Column:
    """Decimal text with its point moved to where the exponent says; other text, and exponents over 99, stay."""
    part = [F.regexp_extract(text, r"^([+-]?)([0-9]*)[.]?([0-9]*)[eE]([+-]?[0-9]{1,2})$", k) for k in range(1, 5)]
    digits, exponent = F.concat(part[1], part[2]), part[3].try_cast("int")
    point = F.length(part[1]) + exponent
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    whole = F.greatest(point, F.lit(1))
    moved = F.concat(part[0], F.substring(padded, F.lit(1), whole), F.lit("."), F.substring(padded, whole + 1, F.length(padded)))
    return F.when(exponent.isNotNull() & (digits != ""), moved).otherwise(text)


def round_decimal_text(text: str | Column, scale: int = 2) -> Column:
    """Round the decimal value a text spells (not its binary double) half away from zero."""
    t = _without_exponent(F.trim(F.col(text) if isinstance(text, str) else text))
    # Rounding half away from zero looks at one digit only; a cast that rounded
    # the later ones first could turn 1.00499... into 1.005.
    cut = F.regexp_replace(t, rf"^([+-]?[0-9]*\.[0-9]{{{scale + 1}}})[0-9]+$", "$1")
    written = F.coalesce(cut.try_cast(f"decimal(38,{scale + 1})"), t.try_cast("decimal(38,18)"))
    large = t.try_cast("double")  # beyond a decimal's range a double has no fraction
    return F.coalesce(
        (F.round(written, scale) + F.lit(0)).cast("double"), F.when(F.abs(large) < float("inf"), large)
    ) + F.lit(0.0)
