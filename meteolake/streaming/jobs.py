"""Structured Streaming versions of the incremental jobs.

Each job reads landed data as a file stream and applies the batch logic of
the library in ``foreachBatch``, writing with operations that are idempotent
per micro-batch (dynamic partition overwrite of touched days, or overwrite of
a per-batch folder).  Progress lives in the checkpoint location, so a
stopped job resumes after the last committed batch, and a batch replayed
after a failure rewrites exactly what it wrote before.

Late data needs no watermark: a row for any past day updates that day,
because touched days are recomputed from the zone rather than kept as
streaming aggregation state (which could not retract a row replaced by a
later file).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteolake.operators.blocks import content_print, decode_blocks
from meteolake.operators.daily import daily_means
from meteolake.operators.raw import validate_headers
from meteolake.plans.incremental import ZONE_SCHEMA, ensure_trusted_zone, merge_into_trusted
from meteolake.schema import MEASURES, TABLE_SCHEMA, TRUSTED_COLUMNS
from meteolake.sources.tables import path_missing

RAW_LINES_SCHEMA = "city STRING, path STRING, line_no INT, text STRING, modified_at TIMESTAMP"
BLOCKS_SCHEMA = (
    "block_id BIGINT, request_id BIGINT, location_id BIGINT, start_s BIGINT, end_s BIGINT, step_s BIGINT, "
    "variables ARRAY<STRING>, series ARRAY<ARRAY<DOUBLE>>, utc_offset_s INT, received_at TIMESTAMP"
)
DECODED_SCHEMA = "block_id BIGINT, request_id BIGINT, location_id BIGINT, hour TIMESTAMP, " + ", ".join(f"{m} DOUBLE" for m in MEASURES)


def _stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet folder at ``path``, or None while nothing has been written there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return None


def landed_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of Parquet files landing in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def raw_files_to_trusted(
    spark: SparkSession,
    raw_stream: DataFrame,
    stations: DataFrame,
    trusted_path: str,
    checkpoint: str,
    rejected_path: str | None = None,
    daily_means_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean raw files as they land and upsert them into the trusted zone.

    Every micro-batch must hold whole files (a file arrives whole).  Files
    with a bad header are appended to ``rejected_path`` as they arrive.  With
    ``daily_means_path``, the per-city daily means of every touched day are
    recomputed from the zone and replaced, so late files for old days update
    those days.
    """
    ensure_trusted_zone(spark, trusted_path)

    def batch(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        try:
            if lines.isEmpty():
                return
            days = merge_into_trusted(spark, trusted_path, lines, stations)
            if rejected_path is not None:
                bad = validate_headers(lines).where(F.col("problem").isin("order", "columns"))
                bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("batch_id").parquet(rejected_path)
            if daily_means_path is not None and days:
                trusted = spark.read.schema(ZONE_SCHEMA).parquet(trusted_path).where(F.col("fecha").isin(days))
                daily_means(trusted.select(*TRUSTED_COLUMNS)).hint("rebalance", "fecha").write.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).partitionBy("fecha").parquet(daily_means_path)
        finally:
            lines.unpersist()

    return _run(raw_stream, batch, checkpoint, available_now)


def table_appends_keyed(
    spark: SparkSession,
    table_stream: DataFrame,
    keyed_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Copy streamed table inserts into a keyed table where the first row of each station-hour wins.

    Within a batch the earliest loaded row per key is taken; keys already
    stored by earlier batches are skipped.  The keyed table is partitioned by
    day and batch, so a batch only reads the days it touches, and each batch
    writes its own folders (overwritten on replay): a restart never adds a
    key twice.
    """
    stored_schema = T.StructType(
        [*TABLE_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())]
    )

    def batch(rows: DataFrame, batch_id: int) -> None:
        dated = rows.where(F.col("date").isNotNull()).withColumn("day", F.to_date("date"))
        w = Window.partitionBy("location_id", "date").orderBy(F.col("loaded_at").asc())
        first = dated.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r").checkpoint()
        days = [r[0] for r in first.select("day").distinct().collect()]
        stored = _stored(spark, keyed_path, stored_schema)
        if stored is not None and days:
            seen = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("location_id", "date")
            first = first.join(seen, ["location_id", "date"], "left_anti")
        first.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("day", "batch_id").parquet(keyed_path)

    return _run(table_stream, batch, checkpoint, available_now)


def decode_blocks_once(
    spark: SparkSession,
    block_stream: DataFrame,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode API blocks as they arrive, keeping one copy of a repeatedly delivered response.

    The copy with the smallest block id counts, also when it arrives last: then
    the rows written for another copy are withdrawn.  Known responses are kept
    as fingerprints by the day they begin, so a batch reads only the days it
    brings.  Every batch writes folders of its own (overwritten on replay);
    :func:`decoded_so_far` reads the rows that still stand.
    """
    output = output_path.rstrip("/")

    def write(rows: DataFrame, name: str, batch_id: int, *folders: str) -> None:
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        writer = numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*folders, "batch_id").parquet(f"{output}/{name}")

    def batch(blocks: DataFrame, batch_id: int) -> None:
        day = F.to_date(F.timestamp_seconds("start_s")).alias("day")
        arrived = blocks.select("block_id", content_print().alias("print"), day).groupBy("day", "print").agg(F.min("block_id").alias("block_id"))
        arrived = arrived.checkpoint()
        days = [row["day"] for row in arrived.select("day").distinct().collect()]
        stored = _stored(spark, f"{output}/known")
        if stored is None:
            fresh = arrived.withColumn("earlier", F.lit(None).cast("long"))
        else:
            known = stored.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).groupBy("day", "print").agg(F.min("block_id").alias("earlier"))
            fresh = arrived.join(known, ["day", "print"], "left").where("earlier IS NULL OR block_id < earlier")
        fresh = fresh.checkpoint()
        # What is known is written last: until then a replay finds the state that this run found.
        write(decode_blocks(blocks.join(fresh.select("block_id"), "block_id", "left_semi")), "decoded", batch_id)
        write(fresh.where("earlier IS NOT NULL").select(F.col("earlier").alias("block_id")), "withdrawn", batch_id)
        write(fresh.select("print", "block_id", "day"), "known", batch_id, "day")

    return _run(block_stream, batch, checkpoint, available_now)


def decoded_so_far(spark: SparkSession, output_path: str) -> DataFrame:
    """The hours that :func:`decode_blocks_once` has written and not withdrawn."""
    output = output_path.rstrip("/")
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(f"{output}/decoded")
    withdrawn = _stored(spark, f"{output}/withdrawn")
    return decoded if withdrawn is None else decoded.join(withdrawn.select("block_id"), "block_id", "left_anti")
