"""Joining rows back to statistics of their groups, whatever the groups' sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_GROUPS = 1000
SALTS = 1000


def _same(by: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in by])


def with_group_stats(rows: DataFrame, stats: DataFrame, by: list[str], columns: list[str],
                     size: str = "n") -> DataFrame:
    """``rows`` with ``columns`` of the ``stats`` row of their group; rows without one are left out.

    A plain join sends all rows of a group to one task. Here the
    ``HOT_GROUPS`` largest groups by ``size`` get their statistics from a
    broadcast of as many rows; any other group has less than one row in
    ``HOT_GROUPS`` and is joined as usual, while the rows already served are
    dealt evenly. NULL is a group like any other; without ``by``, all rows are
    one group.
    """
    if not by:
        return rows.crossJoin(F.broadcast(stats.select(*columns)))
    found = F.struct(*columns)
    hot = stats.orderBy(F.desc(size)).limit(HOT_GROUPS).select(*[F.col(c).alias(f"_hot_{c}") for c in by],
                                                               found.alias("_hot"))
    rest = stats.select(*[F.col(c).alias(f"_group_{c}") for c in by], found.alias("_found"), F.lit(0).alias("_none"))
    salt = F.when(F.col("_hot").isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)).cast("int") + 1)
    joined = (rows.join(F.broadcast(hot), _same(by, "_hot_"), "left").withColumn("_salt", salt)
              .join(rest, _same(by, "_group_") & (F.col("_salt") == F.col("_none")), "left")
              .withColumn("_found", F.coalesce("_hot", "_found")).filter("_found is not null"))
    return joined.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in columns])
