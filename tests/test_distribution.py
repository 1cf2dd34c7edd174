import math
import random

import numpy as np
import pytest

from folio.operators import distribution

PLOTTED = [2, 3, 2, 5, 7, 2, 2, 8]


def _frame(spark, samples):
    rows = [(sid, float(x)) for sid, xs in samples.items() for x in xs]
    return spark.createDataFrame(rows, "sample_id string, x double")


def test_histogram_of_plotted_sample(spark):
    rows = distribution.histogram(_frame(spark, {"s": PLOTTED}), "x", ["sample_id"]).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [5, 0, 1, 2]
    assert [r.lo for r in rows] + [rows[-1].hi] == pytest.approx([2, 3.5, 5, 6.5, 8])


def test_histogram_counts_sum_and_constant_sample(spark):
    rng = random.Random(3)
    xs = [rng.lognormvariate(0, 1) for _ in range(3000)]
    df = _frame(spark, {"wide": xs, "flat": [0.1] * 7})
    rows = distribution.histogram(df, "x", ["sample_id"]).collect()
    wide = [r for r in rows if r.sample_id == "wide"]
    assert sum(r["count"] for r in wide) == len(xs)
    assert sorted(r.bin for r in wide) == list(range(len(wide)))
    flat = [r for r in rows if r.sample_id == "flat"]
    assert len(flat) == 1 and flat[0]["count"] == 7


def test_kernel_density_of_plotted_sample(spark):
    rows = distribution.kernel_density(_frame(spark, {"s": PLOTTED, "one": [4.0]}), "x", ["sample_id"]).collect()
    assert {r.sample_id for r in rows} == {"s"} and len(rows) == 200
    by_point = {r.point: r for r in rows}
    assert by_point[0].x == 2 and by_point[199].x == 8
    assert by_point[0].density == pytest.approx(0.153447, abs=1e-6)
    assert by_point[199].density == pytest.approx(0.061931, abs=1e-6)
    h = np.std(PLOTTED, ddof=1) * len(PLOTTED) ** -0.2
    assert h == pytest.approx(1.632808, abs=1e-6)
    x = by_point[100].x
    brute = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in PLOTTED) / (len(PLOTTED) * h * math.sqrt(2 * math.pi))
    assert by_point[100].density == pytest.approx(brute, rel=1e-12)


@pytest.mark.parametrize("limit", [1_000_000, 50])
def test_interpolated_quantiles_match_numpy(spark, limit):
    rng = random.Random(11)
    samples = {"a": [rng.randint(1, 99) for _ in range(2500)], "b": [rng.gauss(5, 2) for _ in range(1700)],
               "c": [1.5]}
    got = {r.sample_id: r for r in distribution.interpolated_quantiles(
        _frame(spark, samples), "x", ["sample_id"], [0.25, 0.5, 0.75], max_candidates=limit, fanout=8).collect()}
    for sid, xs in samples.items():
        want = np.percentile(xs, [25, 50, 75])
        assert [got[sid].q0, got[sid].q1, got[sid].q2] == pytest.approx(list(want), rel=1e-12)


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(5)
    xs = [rng.expovariate(1.0) for _ in range(20000)]
    r = distribution.approx_quantiles(_frame(spark, {"s": xs}), "x", ["sample_id"], [0.01, 0.5, 0.99], 0.005).first()
    s = sorted(xs)
    for p, v in zip([0.01, 0.5, 0.99], [r.q0, r.q1, r.q2]):
        below = sum(1 for x in s if x < v)
        at_most = sum(1 for x in s if x <= v)
        assert v in xs and below < (p + 0.005) * len(s) and at_most >= (p - 0.005) * len(s)


def test_frequencies_merge_signed_zero(spark):
    df = spark.createDataFrame([("s", 0.0), ("s", -0.0), ("s", 1.0), ("s", None)], "sample_id string, x double")
    got = {(r.value, r.n) for r in distribution.frequencies(df, "x", ["sample_id"]).collect()}
    assert got == {(0.0, 2), (1.0, 1)}


@pytest.mark.parametrize("xs, counts", [
    (PLOTTED, [5, 0, 1, 2]), ([4.0] * 5, [5]), ([1.0, 2.0], [1, 1]), ([], [])])
def test_whole_columns_and_null_groups_equal_named_ones(spark, xs, counts):
    df = spark.createDataFrame([(None, float(x)) for x in xs] + [("a", 1.0), ("a", 9.0)], "g string, x double")
    whole = distribution.histogram(df.filter("g is null"), "x", []).orderBy("bin").collect()
    assert [r["count"] for r in whole] == counts
    none = distribution.histogram(df, "x", ["g"]).filter("g is null").drop("g").orderBy("bin").collect()
    assert none == whole
    density = distribution.kernel_density(df.filter("g is null"), "x", []).orderBy("point").collect()
    assert len(density) == (200 if len(set(xs)) > 1 else 0)
    none = distribution.kernel_density(df, "x", ["g"]).filter("g is null").orderBy("point").collect()
    assert [tuple(r)[1:] for r in none] == [pytest.approx(tuple(r)) for r in density]


def test_quantiles_of_the_widest_ranges(spark):
    xs = [-1.7e308, 1.7e308, 0.0, 1e-300, 2e-300, 3e-300, 5.0] + [float(n) for n in range(60)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    row = distribution.interpolated_quantiles(df, "x", [], [0.5], max_candidates=3, fanout=16).first()
    assert row["q0"] == np.median(xs)
