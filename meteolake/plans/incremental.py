"""Incremental maintenance of the trusted and refined zones.

Instead of rebuilding from the whole raw zone, newly landed files are
cleaned on their own and merged into the trusted zone day by day, with the
same choice rule as a full rebuild (latest landed file, then greatest path,
then greatest line).  The trusted zone keeps each row's provenance for that
purpose.  Only the days the new files touch are read and rewritten (dynamic
partition overwrite); the merged rows are stored first because they are
written over the partitions they were read from.  Merging the same files
again changes nothing.

The refined zone is kept partitioned by day for the same reason: only the
days whose two-city rows may have changed are recomputed and replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators.daily import refined_daily
from meteolake.operators.raw import unusual_files
from meteolake.operators.trusted import trusted_candidates
from meteolake.schema import TRUSTED_COLUMNS, TRUSTED_SCHEMA, refined_schema
from meteolake.session import stored
from meteolake.sources.tables import path_missing

ZONE_SCHEMA = T.StructType(
    [
        *TRUSTED_SCHEMA.fields,
        T.StructField("src_landed_at", T.TimestampType()),
        T.StructField("src_path", T.StringType()),
        T.StructField("src_line_no", T.IntegerType()),
    ]
)


def ensure_trusted_zone(spark: SparkSession, trusted_path: str) -> None:
    """Create an empty trusted zone folder when none exists yet."""
    try:
        spark.read.schema(ZONE_SCHEMA).parquet(trusted_path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        spark.createDataFrame([], ZONE_SCHEMA).write.mode("ignore").partitionBy("fecha").parquet(trusted_path)


def _touched_days(rows: DataFrame) -> list:
    """Distinct days of ``rows``; bounded by the calendar span, so safe to list on the driver."""
    return [r[0] for r in rows.select("fecha").distinct().collect()]


def merge_into_trusted(spark: SparkSession, trusted_path: str, new_lines: DataFrame, stations: DataFrame) -> list:
    """Merge the trusted rows of newly landed raw lines into the zone; return the touched days.

    Rows move once: ranges of days and stations both bring the candidates of a
    station-hour together and keep the rows of a day in few files.
    """
    # The planner knows the size of stored tables, so that these small ones are not joined by a shuffle of all text.
    unusual, stations = stored(unusual_files(new_lines), "unusual-files"), stored(stations, "stations")
    new_rows = stored(trusted_candidates(new_lines, stations, unusual), "merge-new").where("complete").drop("complete")
    days = _touched_days(new_rows)
    if not days:
        return []
    existing = (
        spark.read.schema(ZONE_SCHEMA)
        .parquet(trusted_path)
        .where(F.col("fecha").isin(days))
        .select(*new_rows.columns)
    )
    key = ["fecha", "location_id", "hour"]
    w = Window.partitionBy(*key).orderBy(
        F.col("src_landed_at").desc(), F.col("src_path").desc(), F.col("src_line_no").desc()
    )
    merged = (
        existing.unionByName(new_rows)
        .repartitionByRange(*key)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
    (
        stored(merged, "merged")
        .sortWithinPartitions(*key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("fecha")
        .parquet(trusted_path)
    )
    return days


def changed_city_days(spark: SparkSession, new_lines: DataFrame, stations: DataFrame, labels: tuple[str, ...]) -> list:
    """Days on which new lines give trusted rows for any of the labelled cities."""
    unusual, wanted = stored(unusual_files(new_lines), "unusual-files"), stored(stations.where(F.col("ciudad").isin(*labels)), "stations")
    # A station-hour has a trusted row if any of its lines is complete; which one is chosen does not matter here.
    days = trusted_candidates(new_lines, wanted, unusual).groupBy("fecha").agg(F.max("complete").alias("complete"))
    return _touched_days(days.where("complete"))


def write_refined_days(
    spark: SparkSession,
    trusted_path: str,
    refined_path: str,
    labels: tuple[str, str],
    codes: tuple[str, str] = ("a", "b"),
    days: list | None = None,
) -> None:
    """Recompute the refined rows of ``days`` (all days when None) and replace only those."""
    trusted = spark.read.schema(ZONE_SCHEMA).parquet(trusted_path).select(*TRUSTED_COLUMNS)
    if days is not None:
        if not days:
            return
        trusted = trusted.where(F.col("fecha").isin(days))
    rows = refined_daily(trusted, labels, codes)
    (
        rows.hint("rebalance", "fecha")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fecha")
        .parquet(refined_path)
    )


def read_refined_days(spark: SparkSession, refined_path: str, codes: tuple[str, str] = ("a", "b")) -> DataFrame:
    """The day-partitioned refined zone in day order, with the refined columns."""
    schema = refined_schema(codes)
    return spark.read.schema(schema).parquet(refined_path).select(*schema.fieldNames()).orderBy("fecha")
