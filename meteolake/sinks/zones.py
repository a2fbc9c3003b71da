"""Parquet zone writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_zone_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a zone folder with ``df`` as Parquet (static overwrite)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
