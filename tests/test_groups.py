"""Group statistics, ungrouped samples, fingerprints and exact recommendations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.operators import groups
from folio.sources.tables import fingerprint, write_table


def test_stats_reach_hot_cold_and_null_groups(spark, monkeypatch):
    monkeypatch.setattr(groups, "HOT_GROUPS", 1)
    rows = spark.createDataFrame([("a", 1)] * 5 + [("b", 2), (None, 3), ("x", 4)], "g string, v int")
    stats = rows.filter("g is null or g != 'x'").groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))
    got = sorted(map(str, groups.with_group_stats(rows, stats, ["g"], ["s"]).collect()))
    assert got == sorted(["Row(g='a', v=1, s=5)"] * 5 + ["Row(g='b', v=2, s=2)", "Row(g=None, v=3, s=3)"])


def test_fingerprint_sees_files_in_nested_partitions(spark, tmp_path):
    frame = spark.createDataFrame([(1, 1, 1)], "a int, b int, v int")
    write_table(frame, str(tmp_path / "t.parquet"), ["a", "b"])
    before = fingerprint(spark, str(tmp_path), ["t"])
    frame.drop("a", "b").write.parquet(str(tmp_path / "t.parquet/a=1/b=2"))
    assert fingerprint(spark, str(tmp_path), ["t"]) != before
