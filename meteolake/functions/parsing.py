"""Column expressions that turn raw text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen and never raises on bad input: text that is not a number or an
instant becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.schema import BYTE_ORDER_MARK, RAW_COLUMNS, RAW_HEADER

# A plain decimal number, optionally signed, with an optional exponent.
# Possessive quantifiers keep the match linear (no backtracking).
DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+$"
# The usual case: so few digits that the value is surely a finite double.
SHORT_DECIMAL_PATTERN = r"^[+-]?+(?:[0-9]{1,200}+(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]{1,2}+)?+$"

# An instant written as 'yyyy-MM-dd HH:mm:ss' (or with 'T' between day and
# time), optionally followed by an offset such as '+00:00', '-05:00' or 'Z'.
_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?"
INSTANT_PATTERN = "^" + _INSTANT + "$"
OFFSET_SUFFIX_PATTERN = r"([+-][0-9]{2}:[0-9]{2}|Z)$"

# Station directory in a raw path: 'st<id>' (or 'st=<id>' in partitioned layouts).
STATION_PATTERN = r"(?:^|/)st=?([0-9]+)(?:/|$)"
# Day carried by a raw file path: 'weather_<day>.csv' or a 'day=<day>' directory.
PATH_DAY_PATTERN = r"(?:weather_|day=)([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x: str | Column) -> Column:
    """NaN and +-infinity become NULL; -0.0 becomes 0.0."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x + F.lit(0.0))


def parse_measure(text: str | Column) -> Column:
    """Read a measure field: trimmed decimal text -> DOUBLE, anything else NULL.

    Empty fields, junk tokens, 'NaN', 'inf' and numbers too large for a double
    give NULL; -0 gives 0.0.  The expression never fails.
    """
    t = F.trim(_col(text))
    value = t.try_cast("double") + F.lit(0.0)
    return F.when(t.rlike(SHORT_DECIMAL_PATTERN), value).when(
        t.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_measure_sql(field: str) -> str:
    """SQL text of :func:`parse_measure` for a field given as SQL (built in one call)."""
    t = f"trim({field})"
    value = f"try_cast({t} AS DOUBLE) + 0.0D"
    return (
        f"CASE WHEN {t} RLIKE '{SHORT_DECIMAL_PATTERN}' THEN {value} "
        f"WHEN {t} RLIKE '{DECIMAL_PATTERN}' AND abs({value}) < double('Infinity') THEN {value} END"
    )


def field_sql(array: str, index: int) -> str:
    """SQL for element ``index`` (0-based) of an array column, NULL when out of range."""
    return f"get({array}, {index})"


def parse_instant(text: str | Column) -> Column:
    """Read instant text as a TIMESTAMP; a written offset applies, else UTC.

    The text is checked against a strict pattern, then converted by Spark's
    built-in string-to-timestamp cast (no formatter per row).  Text without an
    offset gets '+00:00' appended, so the result never depends on the session
    zone; impossible dates such as February 30 give NULL.
    """
    t = _col(text)
    # A text matching the pattern has 19 characters exactly when it has no offset.
    with_offset = F.when(F.length(t) == 19, F.concat(t, F.lit("+00:00"))).otherwise(t)
    return F.when(t.rlike(INSTANT_PATTERN), with_offset.try_cast("timestamp"))


def station_from_path(path: str | Column) -> Column:
    """Station id taken from the 'st<id>' segment of a raw path, else NULL."""
    digits = F.regexp_extract(_col(path), STATION_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def day_from_path(path: str | Column) -> Column:
    """Day named by a raw path ('weather_<day>.csv' or 'day=<day>'), else NULL."""
    text = F.regexp_extract(_col(path), PATH_DAY_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def strip_bom(text: str | Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")


def header_is_standard(header: str | Column) -> Column:
    """True when a header, minus one leading byte-order mark, is the standard one."""
    return F.coalesce(strip_bom(header) == F.lit(RAW_HEADER), F.lit(False))


def header_problem(header: str | Column) -> Column:
    """What is wrong with a raw header: NULL, 'bom', 'order' or 'columns'."""
    h = _col(header)
    bare = strip_bom(h)
    names = F.array_sort(F.split(bare, ",", -1))
    expected = F.array_sort(F.array(*[F.lit(c) for c in RAW_COLUMNS]))
    return (
        F.when(h == F.lit(RAW_HEADER), F.lit(None).cast("string"))
        .when(bare == F.lit(RAW_HEADER), F.lit("bom"))
        .when(names == expected, F.lit("order"))
        .otherwise(F.lit("columns"))
    )


def split_fields(text: str | Column) -> Column:
    """Split a CSV line on commas, keeping trailing empty fields."""
    return F.split(_col(text), ",", -1)
