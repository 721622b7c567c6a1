"""Spark session settings and the shared storage folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the pipeline is tuned for: adaptive execution re-plans joins
# (runtime broadcast of small sides, skew splitting) and coalesces small
# shuffle partitions; ANSI mode stays on so bad casts fail loudly unless a
# ``try_`` function is used on purpose.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}

STORAGE_CONF = "spark.kiln.storage"


def build_session(
    app_name: str = "kiln",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the pipeline's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kiln-checkpoint-"))
    return sc.getCheckpointDir()


def storage_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``spark.kiln.storage`` wins; otherwise a ``kiln`` folder inside the shared
    checkpoint folder.
    """
    configured = spark.conf.get(STORAGE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/kiln"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of a job (never reused, never cleared)."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
