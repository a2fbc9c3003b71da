"""Cleaning of the raw CSV zone, held as one row per text line.

The raw zone is handled as a table of lines ``(city, path, line_no, text,
modified_at)``: line 0 of each file is its header.  Working on lines (rather
than Spark's CSV reader) keeps the path and line number of every value, lets
a bad header reject its whole file instead of silently binding columns by
position, and lets bad lines be reported instead of dropped.

File-level facts (whether the header is right, when the file landed) come from
aggregates that carry no data lines; the lines meet them in one join by path
and all parsing runs in parallel tasks.  A file holds one station-day, so no
path is ever hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.parsing import (
    header_is_standard,
    header_problem,
    field_sql,
    parse_instant,
    parse_measure_sql,
    split_fields,
    station_from_path,
)
from meteolake.functions.timefn import utc_day
from meteolake.schema import MEASURES, RAW_COLUMNS

FIELD_COUNT = len(RAW_COLUMNS)


def validate_headers(raw_lines: DataFrame) -> DataFrame:
    """Per file: header, problem (NULL, 'bom', 'order', 'columns'), ok, data_lines.

    Copies of one (path, line_no) row count once.
    """
    # Only headers carry text into the shuffle; other lines count as numbers.
    headers = raw_lines.where("line_no = 0").groupBy("path").agg(F.max("text").alias("header"))
    counts = raw_lines.groupBy("path").agg(F.count_distinct(F.when(F.col("line_no") > 0, F.col("line_no"))).alias("data_lines"))
    files = counts.join(headers, "path", "left")
    problem = F.when(F.col("header").isNotNull(), header_problem("header")).otherwise(F.lit("columns"))
    return files.select(
        "path",
        "header",
        problem.alias("problem"),
        problem.isNull().alias("ok"),
        "data_lines",
    )


def accepted_files(raw_lines: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """(path, landed_at, file_station) of files whose header, minus one BOM, is standard.

    Headers are read by themselves and landing times without any text, so the
    check never moves data lines.  With ``stations``, only their files.
    """
    headers = (
        raw_lines.where("line_no = 0")
        .groupBy("path")
        .agg(F.max(header_is_standard("text")).alias("header_ok"))
        .where("header_ok")
        .select("path", station_from_path("path").alias("file_station"))
    )
    if stations is not None:
        headers = headers.join(stations.select(F.col("location_id").alias("file_station")), "file_station", "left_semi")
    landed = raw_lines.groupBy("path").agg(F.max("modified_at").alias("landed_at"))
    return headers.join(landed, "path").select("path", "landed_at", "file_station")


def unusual_files(raw_lines: DataFrame) -> DataFrame:
    """(path, accepted, landed_at) of files that are rejected or whose lines differ in their time.

    Every other file is accepted and landed at the time that each of its lines
    has.  Few files are unusual: with a stored table of them, a job need not
    shuffle the text of all lines to learn about their files.
    """
    header = F.max(F.when(F.col("line_no") == 0, header_is_standard("text")))
    files = raw_lines.groupBy("path").agg(
        F.coalesce(header, F.lit(False)).alias("accepted"),
        F.max("modified_at").alias("landed_at"),
        F.min("modified_at").alias("first_at"),
        F.count_if(F.col("modified_at").isNull()).alias("untimed"),
    )
    return files.where("NOT accepted OR first_at < landed_at OR untimed > 0").select("path", "accepted", "landed_at")


def accepted_lines(
    raw_lines: DataFrame, dedupe: bool = True, stations: DataFrame | None = None, unusual: DataFrame | None = None
) -> DataFrame:
    """Data lines (line_no > 0) of files whose header is the standard one.

    Adds ``landed_at`` (the file's latest modification time) and ``fields``
    (the line split on commas).  With ``dedupe``, copies of one
    (path, line_no) row are kept once.  With ``stations``, lines of other
    stations are dropped before anything is parsed.  ``unusual`` is the stored
    table of :func:`unusual_files`, if there is one.
    """
    lines = raw_lines.where(F.col("line_no") > 0)
    if unusual is None:
        lines = lines.join(accepted_files(raw_lines, stations), "path", "inner")
    else:
        lines = lines.join(unusual, "path", "left").where("coalesce(accepted, true)").drop("accepted")
        lines = lines.withColumn("landed_at", F.coalesce("landed_at", "modified_at")).withColumn("file_station", station_from_path("path"))
        if stations is not None:
            lines = lines.join(stations.select(F.col("location_id").alias("file_station")), "file_station", "left_semi")
    if dedupe:
        lines = lines.dropDuplicates(["path", "line_no"])
    return lines.withColumn("fields", split_fields("text"))


def well_formed(lines: DataFrame) -> DataFrame:
    """Lines that split into exactly 23 fields."""
    return lines.where(F.size("fields") == FIELD_COUNT)


def measure_columns(fields: str = "fields") -> list[Column]:
    """The 22 measures of a split line as DOUBLE (bad text or missing field -> NULL)."""
    return [F.expr(parse_measure_sql(field_sql(fields, i + 1))).alias(m) for i, m in enumerate(MEASURES)]


def instant_column(fields: str = "fields") -> Column:
    """The line's instant: its first field, trimmed, with any offset applied."""
    return parse_instant(F.trim(F.expr(field_sql(fields, 0))))


def raw_text_columns(fields: str = "fields") -> list[Column]:
    """The 23 fields as text bound to the header names; empty text is NULL."""
    out = []
    for i, name in enumerate(RAW_COLUMNS):
        v = field_sql(fields, i)
        out.append(F.expr(f"CASE WHEN {v} != '' THEN {v} END").alias(name))
    return out


def text_columns(lines: DataFrame) -> DataFrame:
    """The well-formed of split lines as 23 text columns, keyed by (path, line_no)."""
    return well_formed(lines).select("path", "line_no", *raw_text_columns())


def bad_field_count_lines(lines: DataFrame) -> DataFrame:
    """Those of split lines that do not have 23 fields."""
    return lines.where(F.size("fields") != FIELD_COUNT).select(
        "path", "line_no", F.size("fields").alias("fields"), "text"
    )


def cast_measures(raw_lines: DataFrame) -> DataFrame:
    """(path, line_no) and the 22 measures as DOUBLE, bad text NULL."""
    return well_formed(accepted_lines(raw_lines)).select("path", "line_no", *measure_columns())


def derive_day(raw_lines: DataFrame) -> DataFrame:
    """(path, line_no, ts, fecha): the line's instant and its UTC day."""
    lines = well_formed(accepted_lines(raw_lines)).withColumn("ts", instant_column())
    return lines.select("path", "line_no", "ts", utc_day("ts").alias("fecha"))


def with_station(df: DataFrame, path: str = "path") -> DataFrame:
    """Add ``location_id`` from the 'st<id>' segment of the path (per file when known)."""
    if "file_station" in df.columns:
        return df.withColumnRenamed("file_station", "location_id")
    return df.withColumn("location_id", station_from_path(path))


def project_columns(raw_lines: DataFrame, stations: DataFrame) -> DataFrame:
    """The 24 projected columns (fecha, 22 measures, ciudad) of every well-formed line.

    Nothing is filtered: unparseable dates give a NULL fecha, bad measures
    NULL values, unknown stations a NULL ciudad.
    """
    lines = with_station(well_formed(accepted_lines(raw_lines)))
    typed = lines.select(
        "location_id",
        utc_day(instant_column()).alias("fecha"),
        *measure_columns(),
    )
    tagged = typed.join(stations.select("location_id", "ciudad"), "location_id", "left")
    return tagged.select("fecha", *MEASURES, "ciudad")


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (or in any column of ``subset``)."""
    return df.dropna(how="any", subset=subset)


def filter_day(df: DataFrame, day, column: str = "fecha") -> DataFrame:
    """Rows whose day column equals ``day``; NULL never matches."""
    return df.where(F.col(column) == F.lit(day).cast("date"))


def parsed_lines(raw_lines: DataFrame, dedupe: bool = False) -> DataFrame:
    """Well-formed accepted lines with station, instant and typed measures."""
    lines = with_station(well_formed(accepted_lines(raw_lines, dedupe=dedupe)))
    return lines.select(
        "path",
        "line_no",
        "landed_at",
        "location_id",
        instant_column().alias("hour"),
        *measure_columns(),
    )


def complete_lines(raw_lines: DataFrame, stations: DataFrame | None = None, unusual: DataFrame | None = None) -> DataFrame:
    """Accepted lines, parsed once, with a ``complete`` flag.

    A line is complete with a station id, a valid instant and all 22
    measures.  Incomplete lines are kept (flagged) so that the choice per
    station-hour can rank complete lines first instead of filtering before
    it: a filter here would be pushed below the projection and re-evaluate
    the parsing once per measure.
    """
    lines = with_station(accepted_lines(raw_lines, dedupe=False, stations=stations, unusual=unusual))
    parsed = lines.select(
        "path",
        "line_no",
        "landed_at",
        "location_id",
        F.when(F.size("fields") == FIELD_COUNT, instant_column()).alias("hour"),
        *measure_columns(),
    )
    complete = " AND ".join(["hour IS NOT NULL", "location_id IS NOT NULL"] + [f"{m} IS NOT NULL" for m in MEASURES])
    return parsed.withColumn("complete", F.expr(complete))


def latest_per_station_hour(lines: DataFrame) -> DataFrame:
    """One complete line per (location_id, hour): latest landed file, then greatest path, line_no.

    Complete lines rank before incomplete ones, so the winner is the latest
    complete line and keys with no complete line drop out.  The window is
    partitioned by the fine-grained (station, hour) key, so a station or city
    with a large share of the rows is still spread over many tasks; Spark's
    window group limit trims candidates before the shuffle.
    """
    order = [F.col("landed_at").desc(), F.col("path").desc(), F.col("line_no").desc()]
    if "complete" in lines.columns:
        order = [F.col("complete").desc()] + order
    w = Window.partitionBy("location_id", "hour").orderBy(*order)
    ranked = lines.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    if "complete" in lines.columns:
        ranked = ranked.where(F.col("complete")).drop("complete")
    return ranked.drop("_rank")


def quarantine_lines(raw_lines: DataFrame) -> DataFrame:
    """Unusable data lines of accepted files with the first reason that applies.

    'fields' when the line does not split into 23 fields, 'date' when its first
    field is not an instant, 'value' when a non-empty trimmed measure is not a
    finite number.  Lines whose measures are merely empty are not listed.
    """
    # The generator keeps the filter on the reason from splitting the line again.
    lines = raw_lines.where("line_no > 0").select("path", "line_no", "text", F.explode(F.array(split_fields("text"))).alias("fields"))
    bad_value = F.expr(
        " OR ".join(
            f"(trim({field_sql('fields', i + 1)}) != '' AND ({parse_measure_sql(field_sql('fields', i + 1))}) IS NULL)"
            for i in range(len(MEASURES))
        )
    )
    reason = (
        F.when(F.size("fields") != FIELD_COUNT, F.lit("fields"))
        .when(instant_column().isNull(), F.lit("date"))
        .when(bad_value, F.lit("value"))
    )
    bad = lines.select("path", "line_no", reason.alias("reason"), "text").where(F.col("reason").isNotNull())
    return bad.join(accepted_files(raw_lines).select("path"), "path", "left_semi").dropDuplicates(["path", "line_no"])
