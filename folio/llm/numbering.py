"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 1024


def number_rows(df: DataFrame, group: str, key: Column, name: str, lanes: int = LANES) -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps.

    A window over a whole group would sort it in one task. Here each group is
    dealt over ``lanes`` by a hash of ``key``; rows are numbered inside their
    lane and shifted by the row count of the lanes before it, so a group that
    holds most rows is still numbered by ``lanes`` tasks. The order is a fixed
    shuffle of the keys. ``df`` is read twice, so pass a stored table.

    Rows with equal or null keys share a lane and are numbered in any order.
    """
    dealt = df.withColumn("_lane", F.pmod(F.xxhash64(key), F.lit(lanes)).cast("int")).withColumn("_key", key)
    before = Window.partitionBy("_group").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias("_group"), "_lane").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_group", F.col("_lane").alias("_start_lane"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_lane").orderBy("_key")
    return (dealt.withColumn("_inside", F.row_number().over(inside) - 1)
            .join(starts, (F.col(group) == F.col("_group")) & (F.col("_lane") == F.col("_start_lane")))
            .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
            .drop("_lane", "_key", "_group", "_start_lane", "_start", "_inside"))
