"""Zone jobs: raw -> trusted -> refined, and reading the published result.

Each job takes its paths and settings as arguments.  The trusted zone is
partitioned by ``fecha`` so incremental jobs can replace single days and
readers can prune by day; the refined zone (one row per day) is small and
written sorted by day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators.daily import refined_daily
from meteolake.operators.raw import unusual_files, validate_headers
from meteolake.operators.trusted import trusted_with_provenance
from meteolake.schema import TRUSTED_COLUMNS, TRUSTED_SCHEMA, refined_columns, refined_schema
from meteolake.session import stored
from meteolake.sources.tables import path_missing


@dataclass
class TrustedBuild:
    """Outcome of a trusted build: the zone path and the rejected-file report path."""

    trusted_path: str
    rejected_path: str | None


def write_trusted(trusted: DataFrame, trusted_path: str) -> None:
    """Replace the trusted zone with ``trusted``, one folder per day.

    Rows may carry their provenance columns (source file landing time, path
    and line), which incremental merges use; readers do not see them.

    Rows are rebalanced by day before writing: adaptive execution packs small
    days into few tasks (one file per day) and splits a day holding a large
    share of the rows into advisory-size pieces, so no task writes a hot day
    alone and no day ends up as hundreds of tiny files.
    """
    (
        trusted.hint("rebalance", "fecha")
        .sortWithinPartitions("fecha", "location_id", "hour")
        .write.mode("overwrite")
        .partitionBy("fecha")
        .parquet(trusted_path)
    )


def read_trusted(spark: SparkSession, trusted_path: str) -> DataFrame:
    """Read the trusted zone back as typed rows, in the trusted column order."""
    return spark.read.schema(TRUSTED_SCHEMA).parquet(trusted_path).select(*TRUSTED_COLUMNS)


def build_trusted(
    raw_lines: DataFrame,
    stations: DataFrame,
    trusted_path: str,
    rejected_path: str | None = None,
) -> TrustedBuild:
    """Clean the raw zone into the trusted zone, replacing it whole.

    Files whose header is not the standard one are written to
    ``rejected_path`` (path, header, problem, data_lines) when given.
    """
    # The planner knows the size of stored tables, so that these small ones are not joined by a shuffle of all text.
    unusual, stations = stored(unusual_files(raw_lines), "unusual-files"), stored(stations, "stations")
    write_trusted(trusted_with_provenance(raw_lines, stations, unusual), trusted_path)
    if rejected_path is not None:
        # A leading byte-order mark is tolerated; other header problems reject the file.
        rejected = validate_headers(raw_lines).where(F.col("problem").isin("order", "columns"))
        rejected.drop("ok").write.mode("overwrite").parquet(rejected_path)
    return TrustedBuild(trusted_path, rejected_path)


def build_refined(
    trusted: DataFrame,
    refined_path: str,
    labels: tuple[str, str],
    codes: tuple[str, str] = ("a", "b"),
    difference: str = "means",
    files: int = 1,
) -> None:
    """Write the 46-column daily comparison of two cities, sorted by day.

    The result has one row per day, so it is small at any input size; it is
    range-partitioned into ``files`` files whose name order is day order.
    """
    refined = refined_daily(trusted, labels, codes, difference)
    laid_out = refined.coalesce(1) if files == 1 else refined.repartitionByRange(files, "fecha")
    laid_out.sortWithinPartitions("fecha").write.mode("overwrite").parquet(refined_path)


def read_refined(spark: SparkSession, refined_path: str, codes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Read a refined zone back in day order."""
    return spark.read.schema(refined_schema(codes)).parquet(refined_path).orderBy("fecha")


def refresh_zones(
    spark: SparkSession,
    raw_lines: DataFrame,
    stations: DataFrame,
    trusted_path: str,
    refined_path: str,
    labels: tuple[str, str],
    codes: tuple[str, str] = ("a", "b"),
    rejected_path: str | None = None,
) -> DataFrame:
    """Scheduled full recompute: trusted, then refined from the written trusted zone.

    The refined step starts only after the trusted write has succeeded (an
    exception stops the job before it), and reads the zone back so the two
    steps do not recompute the cleaning.
    """
    build_trusted(raw_lines, stations, trusted_path, rejected_path)
    build_refined(read_trusted(spark, trusted_path), refined_path, labels, codes)
    return read_refined(spark, refined_path, codes)


def read_latest_result(spark: SparkSession, refined_path: str, codes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """The whole published refined result, or an empty frame with its schema.

    Every Parquet file of the folder is read; other files (such as a success
    marker) are ignored.  A missing folder gives zero rows.
    """
    schema = refined_schema(codes)
    try:
        df = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(refined_path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*refined_columns(codes))


def last_file_rows(spark: SparkSession, refined_path: str, codes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Rows of the last Parquet file by name in the published folder (empty when none).

    Only file names are listed on the driver; the chosen file is read by Spark.
    """
    published = read_latest_result(spark, refined_path, codes)
    files = sorted(published.inputFiles())
    if not files:
        return published
    return spark.read.schema(refined_schema(codes)).parquet(files[-1]).select(*refined_columns(codes))
