"""Reading the raw tables and writing job outputs.

Every raw table is one Parquet dataset ``<root>/<name>.parquet``. Reads go
through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan. Outputs are written with ``mode("overwrite")`` so a
rerun replaces rather than appends.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from folio.session import output_root


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file; replaces an existing one."""
    fs, jpath = _hadoop_fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def set_file_times(spark: SparkSession, folder: str, seconds: int) -> None:
    """Give all files under ``folder`` one modification time, by which a stream orders them."""
    fs, jpath = _hadoop_fs(spark, folder)
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        fs.setTimes(files.next().getPath(), seconds * 1000, -1)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def fingerprint(spark: SparkSession, root: str, names: list[str]) -> str:
    """Short digest of the names, sizes and times of the input tables' files, nested ones too.

    Model folders and job outputs are keyed by it, so a job that reads a
    saved model knows the model was fitted on the same inputs.
    """
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8"))
    for name in sorted(names):
        fs, jpath = _hadoop_fs(spark, table_path(root, name))
        if not fs.exists(jpath):
            digest.update(f"{name}:missing".encode())
            continue
        files, found = fs.listFiles(jpath, True), []
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def job_folder(spark: SparkSession, job: str, key: str) -> str:
    """Folder of one job's outputs for one input fingerprint."""
    return f"{output_root(spark)}/{job}/{key}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
