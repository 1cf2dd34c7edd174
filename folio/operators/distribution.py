"""Distribution tables per group: frequencies, exact and approximate quantiles,
histograms and kernel densities.

Every operator starts from the frequency form ``(group, value, count)``,
which a partial aggregation builds inside each task, so repeated values of a
hot group are combined before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.groups import with_group_stats
from folio.operators.moments import moments
from folio.session import checkpoint_root

#: One column for all group columns. It is never null, so a NULL group joins like any other, and
#: without group columns all rows have the same one.
GROUP = "_group"
MAX_BINS = 1000
GRID_POINTS = 200


def frequencies(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """One row per group and distinct non-null value with its count; -0.0 equals 0.0."""
    x = (F.col(value).cast("double") + F.lit(0.0)).alias("value")
    return (df.select(*by, x).filter(F.col("value").isNotNull())
            .groupBy(*by, "value").agg(F.count(F.lit(1)).alias("n")))


def _grouped(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Stored frequencies by ``GROUP``."""
    checkpoint_root(df.sparkSession)
    return frequencies(df.withColumn(GROUP, F.struct(F.lit(0).alias("_all"), *by)), value, [GROUP]).checkpoint()


def _ungrouped(df: DataFrame, by: list[str]) -> DataFrame:
    return df.select(*[F.col(f"{GROUP}.{c}").alias(c) for c in by], *[c for c in df.columns if c != GROUP])


def order_statistics(freq: DataFrame, targets: DataFrame, max_candidates: int = 1_000_000,
                     fanout: int = 1024) -> DataFrame:
    """Exact order statistics without putting a whole group in one task.

    ``freq`` is a frequency table ``(GROUP, value, n)``; ``targets`` holds a
    few rows ``(GROUP, r)`` for each group with a 0-based rank ``r``. Each target
    keeps a value bracket ``[lo, hi]`` and the number of values below it. While
    a bracket holds more than ``max_candidates`` distinct values, it is cut into
    ``fanout`` equal-width buckets, counted by one aggregation, and narrowed to
    the bucket holding rank ``r`` (its own minimum and maximum become the new
    bracket, so the count below stays exact). A final window then ranks at
    most ``max_candidates`` distinct values per target.
    """
    keys = [GROUP, "r"]
    bounds = freq.groupBy(GROUP).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("cand"))
    state = targets.join(bounds, GROUP).withColumn("below", F.lit(0).cast("long"))
    wide = (F.col("cand") > max_candidates) & (F.col("lo") < F.col("hi"))

    def inside(brackets: DataFrame) -> DataFrame:
        """Frequencies inside each bracket; the rows of a large group stay where they are."""
        listed = brackets.groupBy(GROUP).agg(F.collect_list(F.struct("r", "lo", "hi", "below")).alias("brackets"), F.max("cand").alias("cand"))
        return (with_group_stats(freq, listed, [GROUP], ["brackets"], size="cand")
                .select(GROUP, "value", "n", F.inline("brackets")).filter(F.col("value").between(F.col("lo"), F.col("hi"))))

    while not state.filter(wide).isEmpty():
        # Halves, so that the width of the widest bracket is still a number.
        share = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.least(F.floor(share * fanout), F.lit(fanout - 1)).cast("int")
        counted = (inside(state.filter(wide)).groupBy(*keys, "below", bucket.alias("b"))
                   .agg(F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("cand"), F.min("value").alias("lo"), F.max("value").alias("hi")))
        through = F.col("below") + F.sum("cnt").over(Window.partitionBy(*keys).orderBy("b"))
        picked = (counted.withColumn("through", through)
                  .filter((F.col("through") > F.col("r")) & (F.col("through") - F.col("cnt") <= F.col("r")))
                  .select(*keys, "lo", "hi", "cand", (F.col("through") - F.col("cnt")).alias("below")))
        # Each round reads the previous brackets; a checkpoint keeps the plan short.
        state = state.filter(~wide).unionByName(picked).checkpoint()
    ranked = inside(state).withColumn("through", F.col("below") + F.sum("n").over(Window.partitionBy(*keys).orderBy("value")))
    return (ranked.filter((F.col("through") > F.col("r")) & (F.col("through") - F.col("n") <= F.col("r")))
            .select(*keys, "value"))


def interpolated_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float],
                           **kwargs) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For ``n`` values and probability ``p``, ``h = (n - 1) p``; the result is
    ``x[floor(h)] + (h - floor(h)) (x[floor(h) + 1] - x[floor(h)])``. Output
    ``(by..., q0, q1, ...)`` in the order of ``probs``.
    """
    return _ungrouped(_quantiles(_grouped(df, value, by), probs, **kwargs), by)


def _quantiles(freq: DataFrame, probs: list[float], **kwargs) -> DataFrame:
    counts = freq.groupBy(GROUP).agg(F.sum("n").alias("total"))
    plist = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                      for i, p in enumerate(probs)])
    spots = (counts.select(GROUP, "total", F.explode(plist).alias("q"))
             .withColumn("h", (F.col("total") - 1) * F.col("q.p"))
             .withColumn("r0", F.floor("h").cast("long"))
             .withColumn("r1", F.least(F.col("r0") + 1, F.col("total") - 1))
             .withColumn("frac", F.col("h") - F.col("r0")))
    targets = (spots.select(GROUP, F.explode(F.array("r0", "r1")).alias("r")).distinct())
    stats = order_statistics(freq, targets, **kwargs)
    v0 = stats.select(GROUP, F.col("r").alias("r0"), F.col("value").alias("v0"))
    v1 = stats.select(GROUP, F.col("r").alias("r1"), F.col("value").alias("v1"))
    joined = (spots.join(v0, on=[GROUP, "r0"]).join(v1, on=[GROUP, "r1"])
              .withColumn("qv", F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))))
    return (joined.groupBy(GROUP)
            .agg(*[F.max(F.when(F.col("q.i") == i, F.col("qv"))).alias(f"q{i}")
                   for i in range(len(probs))]))


def histogram(df: DataFrame, value: str, by: list[str], max_bins: int = MAX_BINS) -> DataFrame:
    """Equal-width histogram per group with an automatic bin count.

    Width is the smaller of Sturges' ``(hi - lo) / (log2 n + 1)`` and
    Freedman-Diaconis' ``2 IQR n^(-1/3)`` (Sturges when the IQR is 0);
    ``bins = ceil((hi - lo) / width)`` within [1, ``max_bins``]. Bin b covers
    ``[lo + b w, lo + (b + 1) w)``, the last one closed; empty bins are kept.
    NULL is a group like any other; without ``by``, the whole column is one.
    """
    freq = _grouped(df, value, by)
    stats = freq.groupBy(GROUP).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                    F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct"))
    span = F.col("hi") - F.col("lo")
    sturges = span / (F.log2(F.col("total").cast("double")) + F.lit(1.0))
    iqr = F.col("q1") - F.col("q0")
    fd = F.lit(2.0) * iqr * F.pow(F.col("total").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(span > 0, F.least(F.greatest(F.ceil(span / width), F.lit(1)), F.lit(max_bins))
                  ).otherwise(F.lit(1)).cast("int")
    params = (stats.join(_quantiles(freq, [0.25, 0.75]), on=GROUP).withColumn("bins", bins)
              .withColumn("w", span / F.col("bins")).select(GROUP, "lo", "hi", "bins", "w", "distinct").checkpoint())
    raw_bin = F.floor((F.col("value") - F.col("lo")) / F.col("w"))
    # Correct the floor where rounding put a value on the wrong side of an edge.
    b = F.when(F.col("w") > 0, raw_bin).otherwise(F.lit(0))
    b = F.when(F.col("value") < F.col("lo") + b * F.col("w"), b - 1).otherwise(b)
    b = F.when(F.col("value") >= F.col("lo") + (b + 1) * F.col("w"), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(0)), F.col("bins") - 1).cast("int")
    counts = (with_group_stats(freq, params, [GROUP], ["lo", "bins", "w"], size="distinct").withColumn("bin", b)
              .groupBy(GROUP, "bin").agg(F.sum("n").alias("count")))
    all_bins = params.select(GROUP, "lo", "hi", "bins", "w",
                             F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    edges = all_bins.select(
        GROUP, "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("hi"))
         .otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"))
    full = (edges.join(counts, on=[GROUP, "bin"], how="left")
            .select(GROUP, F.col("bin").cast("int").alias("bin"),
                    F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return _ungrouped(full, by)


def kernel_density(df: DataFrame, value: str, by: list[str], points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid from the minimum to the maximum.

    Bandwidth is Scott's rule ``h = s n^(-1/5)`` with the sample standard
    deviation ``s``. Each distinct value contributes ``count`` kernels; the
    grid is generated next to each frequency row and summed by a partially
    aggregated ``groupBy``, so no group is gathered in one task.
    Groups with fewer than two values or no spread have no rows. NULL is a
    group like any other; without ``by``, the whole column is one.
    """
    freq = _grouped(df, value, by)
    m = moments(freq, "value", [GROUP], 2, weight="n")
    sd = F.sqrt(F.col("m2") * F.col("n") / (F.col("n") - 1))
    params = (m.filter((F.col("n") >= 2) & (F.col("max") > F.col("min")))
              .select(GROUP, F.col("n").alias("size"), F.col("min").alias("lo"), F.col("max").alias("hi"),
                      ((F.col("max") - F.col("min")) / F.lit(points - 1)).alias("step"),
                      (sd * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h")))
    grid_x = F.col("lo") + F.col("point") * F.col("step")
    z = (grid_x - F.col("value")) / F.col("h")
    contrib = (with_group_stats(freq, params, [GROUP], ["size", "lo", "hi", "step", "h"], size="size")
               .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
               .groupBy(GROUP, "point")
               .agg(F.sum(F.col("n") * F.exp(-z * z / 2)).alias("s"),
                    *[F.first(c).alias(c) for c in ("size", "h", "lo", "hi", "step")]))
    norm = F.col("size") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    x = F.when(F.col("point") == points - 1, F.col("hi")) \
        .otherwise(F.col("lo") + F.col("point") * F.col("step"))
    return _ungrouped(contrib.select(GROUP, F.col("point").cast("int").alias("point"), x.alias("x"),
                                     (F.col("s") / norm).alias("density")), by)


def approx_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float],
                     rank_error: float) -> DataFrame:
    """Approximate percentiles per group within a rank error, plus the exact count.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per group,
    so hot groups are summarized inside each task; the accuracy parameter is
    set well beyond ``1 / rank_error``.
    """
    accuracy = int(max(10_000, math.ceil(20 / rank_error)))
    x = F.col(value).cast("double")
    q = F.percentile_approx(x, [float(p) for p in probs], accuracy)
    out = (df.select(*by, x.alias(value)).filter(F.col(value).isNotNull())
           .groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select(*by, "n", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])
