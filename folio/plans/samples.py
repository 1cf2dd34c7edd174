"""Jobs over numeric samples: ``observations`` (one value per row) and
``value_counts`` (samples in frequency form).

Each job takes the session and the folder holding the tables, and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import distribution, moments
from folio.operators.cleaning import clean_ratings
from folio.operators.drift import distribution_drift
from folio.sources.tables import read_table

BY = ["sample_id"]


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations").select("sample_id", "value", "observed_at")


def sample_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every sample (NULL for a sample without values)."""
    return moments.sample_mean(_observations(spark, root), "value", BY)


def central_moment(spark: SparkSession, root: str, orders: tuple[int, ...] = (2, 3, 4, 5, 6)) -> DataFrame:
    """Central moments of the given orders for every sample."""
    return moments.central_moments(_observations(spark, root), "value", BY, list(orders))


def sample_moment_report(spark: SparkSession, root: str) -> DataFrame:
    """Moments 2-4, deviation, shape coefficients and their plain readings per sample."""
    return moments.moment_report(_observations(spark, root), "value", BY)


def sample_skew_kurtosis(spark: SparkSession, root: str) -> DataFrame:
    """Skewness and excess kurtosis per sample, rounded to two places."""
    return moments.rounded_shape(_observations(spark, root), "value", BY, 2)


def weighted_moments(spark: SparkSession, root: str) -> DataFrame:
    """Moments of samples given as (value, count) rows; repeated values add their counts."""
    vc = read_table(spark, root, "value_counts").select("sample_id", "value", "n")
    s = moments.shape(vc, "value", BY, weight="n")
    return s.select("sample_id", F.col("n").alias("n_total"), "mean", "m2", "m3", "m4",
                    "skewness", "kurtosis")


def observation_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequency form of the observations: one row per sample and distinct value."""
    return distribution.frequencies(_observations(spark, root), "value", BY)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width histogram of every sample with an automatic bin count."""
    return distribution.histogram(_observations(spark, root), "value", BY)


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of every sample on a 200-point grid."""
    return distribution.kernel_density(_observations(spark, root), "value", BY)


def approx_sample_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles 1, 25, 50, 75 and 99 of every sample within a 0.005 rank error."""
    q = distribution.approx_quantiles(_observations(spark, root), "value", BY,
                                      [0.01, 0.25, 0.5, 0.75, 0.99], rank_error=0.005)
    return q.select("sample_id", "n", F.col("q0").alias("p01"), F.col("q1").alias("p25"),
                    F.col("q2").alias("p50"), F.col("q3").alias("p75"), F.col("q4").alias("p99"))


def daily_sample_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population variance of every sample per UTC day of measurement."""
    obs = _observations(spark, root).withColumn("day", F.to_date("observed_at"))
    m = moments.moments(obs, "value", ["sample_id", "day"], 2)
    return m.select("sample_id", "day", "n",
                    F.when(F.col("n") > 0, F.col("mean")).alias("mean"), "m2")


def whole_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """Moments and shape of whole columns, each taken as one sample without groups."""
    counted = read_table(spark, root, "value_counts").select("value", "n")
    samples = [("observations", _observations(spark, root), "value", None),
               ("ratings", clean_ratings(read_table(spark, root, "book_ratings")), "rating", None),
               ("frequencies", counted, "value", "n")]
    reports = []
    for name, rows, value, weight in samples:
        finite = rows.filter(F.abs(F.col(value).cast("double")) < float("inf"))
        s = moments.shape(finite, value, [], weight)
        reports.append(s.select(F.lit(name).alias("sample"), "n", "mean", "m2", "m3", "m4", "skewness", "kurtosis"))
    return reports[0].union(reports[1]).union(reports[2])


def observation_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each month's values of a sample and those of its month before."""
    month = F.to_date(F.date_trunc("month", "observed_at")).alias("month")
    return distribution_drift(_observations(spark, root).select("sample_id", month, "value"), "value", "sample_id", "month")
