"""Spark session settings and the shared folders that jobs write to.

Jobs never pick a machine-local folder on a cluster: durable outputs, model
folders and checkpoints live under the folder named by ``spark.checkpoint.dir``
(or ``spark.folio.outputDir`` when set). Only a local-mode session without
either setting gets a fresh folder under the system temporary directory, which
is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.folio.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "folio", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with adaptive execution, UTC time and Arrow enabled, UI off.

    Without ``shuffle_partitions`` Spark's own setting stands, and adaptive
    execution merges small partitions.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder on the cluster")
    folder = tempfile.mkdtemp(prefix="folio-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables, quarantines and models."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark)
    # The checkpoint folder of a context ends in a per-application id; outputs
    # sit beside it so that later applications find the same tables.
    parent = root.rsplit("/", 1)[0] if "/" in root else root
    return f"{parent}/folio-output"
