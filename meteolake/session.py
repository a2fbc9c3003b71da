"""Session settings and the shared work folder.

Jobs that must write intermediate zones (stand-in raw zones, checkpoints,
streaming progress) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so that any executor can read them and they survive
the loss of a machine.  Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # All instants are handled as UTC; local days use explicit zones.
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive execution coalesce small shuffle partitions, split skewed
    # ones and turn joins against small runtime sides into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Spark's setting to remove shuffle files at the end of each query, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (UTC session zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster, raises when no such folder is configured: a job must not
    silently fall back to a folder only one machine can see.  A local-mode
    session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session: its local disk is the shared storage.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for the cluster "
        "or call SparkContext.setCheckpointDir"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/meteolake-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    What follows then reads finished files: a lost executor repeats only its
    own tasks, and the planner knows the table's real size.  Nothing reads the
    shuffle files of a finished write again, so Spark removes them at its end.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, name)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@lru_cache(maxsize=8)
def _package_archive(application: str) -> str:
    package = Path(__file__).resolve().parent
    return shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)


def with_library(spark: SparkSession) -> SparkSession:
    """Send this package to the executors, whose Python workers import it."""
    archive = _package_archive(spark.sparkContext.applicationId)
    if not any(file.endswith(f"/{Path(archive).name}") for file in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(archive)
    return spark
