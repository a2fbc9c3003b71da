"""Reading CSV files of the raw zone as raw lines.

Each file is read whole (``wholetext``: raw files hold one station-day, a
few kilobytes) and split into numbered lines, giving the same
``(city, path, line_no, text, modified_at)`` shape as a table of raw lines,
so that every cleaning step applies unchanged to files on disk.  Line numbers
start at 0 for the header; the landing time is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# City directory of a raw path: the segment before the station directory.
CITY_PATTERN = r"/(?:city=)?([^/=]+)/st=?[0-9]+/"


def read_raw_lines(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Every line of every CSV file under ``root`` as raw lines.

    ``relative_to`` (a prefix of the file URIs) is stripped from ``path`` so
    that paths read like ``raw/<city>/st<id>/...`` keys.
    """
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(root, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    if relative_to:
        files = files.withColumn("path", F.regexp_replace("path", "^" + _escape(relative_to.rstrip("/")) + "/", ""))
    lines = files.select(
        "path",
        "modified_at",
        F.posexplode(F.split(F.regexp_replace("value", "\r?\n$", ""), "\r?\n", -1)).alias("line_no", "text"),
    )
    return lines.select(
        F.regexp_extract("path", CITY_PATTERN, 1).alias("city"),
        "path",
        F.col("line_no").cast("int").alias("line_no"),
        "text",
        "modified_at",
    )


def _escape(s: str) -> str:
    special = r"\.^$|?*+()[]{}"
    return "".join("\\" + ch if ch in special else ch for ch in s)
