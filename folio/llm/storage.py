"""Intermediate tables and files in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from folio.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a fresh shared folder, deleted when the application ends."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    filesystem.mkdirs(folder)
    filesystem.deleteOnExit(folder)
    return filesystem.makeQualified(folder).toString()


@contextmanager
def _python_batches(spark: SparkSession, rows: int | None) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python while a job runs."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, before if rows is None else rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def staged(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Cuts the lineage, so later passes neither repeat the work nor depend on
    the executors that did it. With large rows, ``batch_rows`` bounds how many
    of them a Python step holds at once.
    """
    path = f"{new_folder(df.sparkSession, purpose)}/table"
    with _python_batches(df.sparkSession, batch_rows):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
