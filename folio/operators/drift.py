"""How far a sample's distribution moves from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.distribution import frequencies
from folio.operators.groups import with_group_stats
from folio.session import checkpoint_root

#: Samples with more distinct values than this are cut into ranges of values.
WHOLE_VALUES = 100_000
RANGES = 1000


def distribution_drift(df: DataFrame, value: str, by: str, period: str, whole_values: int = WHOLE_VALUES) -> DataFrame:
    """Kolmogorov-Smirnov distance between each period's values and those of the period before.

    That is the largest difference between the shares of values up to any x.
    Periods without values don't count; null and NaN values are left out.
    Counts run along the values of one range only, and each range then shifts by
    what lies below it, so no sample needs to be sorted in one task.
    """
    checkpoint_root(df.sparkSession)
    counted = frequencies(df.filter(~F.isnan(F.col(value).cast("double"))), value, [by, period]).checkpoint()
    along = Window.partitionBy(by).orderBy(period)
    periods = counted.groupBy(by, period).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("values")).select(
        by, period, "total", "values", *[shift(c).over(along).alias(f"{name}_{c}") for name, shift in (("before", F.lag), ("after", F.lead))
                                         for c in (period, "total")])
    shifts = [f"before_{period}", "before_total", f"after_{period}", "after_total"]
    rows = with_group_stats(counted, periods, [by, period], ["total", *shifts], size="values")
    steps = [(k + 1) / RANGES for k in range(RANGES - 1)]
    sizes = counted.groupBy(by).agg(F.count(F.lit(1)).alias("values"))
    large = sizes.filter(F.col("values") > whole_values).withColumnRenamed("values", "size")
    borders = (with_group_stats(counted, large, [by], ["size"], size="size").groupBy(by)
               .agg(F.percentile_approx("value", steps, 10 * RANGES).alias("borders"), F.count(F.lit(1)).alias("values")))
    small = sizes.filter(F.col("values") <= whole_values).select(by, F.array().cast("array<double>").alias("borders"), "values")
    ranged = with_group_stats(rows, borders.union(small), [by], ["borders"], size="values").withColumn(
        "range", F.size(F.filter("borders", lambda x: x < F.col("value"))))
    # Values count for their own period, and against the next one.
    own = F.struct(F.col(period).alias("to"), F.col("total").alias("size"), F.col("before_total").alias("size_before"),
                   F.col("n").alias("now"), F.lit(0).cast("long").alias("then"))
    next_ = F.struct(F.col(f"after_{period}").alias("to"), F.col("after_total").alias("size"), F.col("total").alias("size_before"),
                     F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))
    sides = (ranged.select(by, "range", "value", F.inline(F.array(own, next_)))
             .filter("to is not null and size_before is not null"))
    merged = sides.groupBy(by, "to", "size", "size_before", "range", "value").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    upward = Window.partitionBy(by, "to", "range").orderBy("value")
    gap = F.sum("now").over(upward) / F.col("size") - F.sum("then").over(upward) / F.col("size_before")
    ends = merged.withColumn("gap", gap).groupBy(by, "to", "size", "size_before", "range").agg(
        F.min("gap").alias("least"), F.max("gap").alias("most"), F.sum("now").alias("now"), F.sum("then").alias("then"))
    below = Window.partitionBy(by, "to").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("now").over(below) / F.col("size") - F.sum("then").over(below) / F.col("size_before"), F.lit(0.0))
    distance = (ends.withColumn("shift", shift).groupBy(by, F.col("to").alias(period))
                .agg(F.max(F.greatest(F.abs(F.col("least") + F.col("shift")), F.abs(F.col("most") + F.col("shift")))).alias("ks")))
    return (periods.join(distance, [by, period])
            .select(by, period, F.col("total").alias("n"), F.col(f"before_{period}").alias(f"previous_{period}"),
                    F.col("before_total").alias("n_previous"), "ks"))
