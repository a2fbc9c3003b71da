"""Readers for the Parquet tables a deployment keeps next to its zones."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = ("cities", "locations", "load_requests", "api_blocks", "raw_lines", "db_readings")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet zone."""
    return spark.read.parquet(path)


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
