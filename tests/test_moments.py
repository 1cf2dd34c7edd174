import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from folio.functions.numeric import round_exact


def _frame(spark, samples):
    rows = [(sid, float(x) if x is not None else None) for sid, xs in samples.items() for x in xs]
    return spark.createDataFrame(rows, "sample_id string, x double")


def _exact(xs):
    xs = [Fraction(x) for x in xs]
    n = len(xs)
    mean = sum(xs) / n
    return [float(sum((x - mean) ** k for x in xs) / n) for k in (2, 3, 4)], float(mean)


def test_rounding_follows_binary_value(spark):
    values = [2.675, 0.125, 0.375, -0.004, 1.005, 2.5e-3, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_exact(F.col("v"), 2)).collect()]
    assert got == [round(v, 2) + 0.0 for v in values]
