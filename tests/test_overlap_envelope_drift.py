"""Similar books, lowest curves and drifting samples against plain versions, on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from folio.operators.drift import distribution_drift


@pytest.mark.parametrize("whole_values", [1_000_000, 5])
def test_drift_equals_a_plain_comparison(spark, whole_values):
    random = np.random.default_rng(7)
    months = [dt.date(2003, m, 1) for m in (1, 2, 5, 6)]
    rows = [("x", months[0], 2.0), ("x", months[0], 3.0), *(("x", months[1], v) for v in (1.0, 2.0, 2.0, 3.0)), ("x", months[2], None),
            ("flat", months[0], 0.0), ("flat", months[3], -0.0), ("x", months[3], float("nan")), ("one", months[0], 5.0)]
    rows += [("wide", m, float(v)) for k, m in enumerate(months) for v in random.normal(k / 3, 1 + k, 400).round(1)]
    found = distribution_drift(spark.createDataFrame(rows, "s string, month date, v double"), "v", "s", "month", whole_values)
    got = {(r["s"], r["month"]): tuple(r)[2:] for r in found.collect()}
    assert got["x", months[1]] == (4, months[0], 2, 0.25) and got["flat", months[3]] == (1, months[0], 1, 0.0)
    assert set(got) == {("x", months[1]), ("flat", months[3]), *(("wide", m) for m in months[1:])}
    for before, month in zip(months, months[1:]):
        old, new = (np.sort([v for s, m, v in rows if s == "wide" and m == own]) for own in (before, month))
        x = np.concatenate([old, new])
        gap = np.abs(np.searchsorted(new, x, "right") / 400 - np.searchsorted(old, x, "right") / 400).max()
        assert got["wide", month] == (400, before, 400, pytest.approx(gap, abs=1e-12))
