"""Jobs over the shared tables: laws that must hold whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from folio.plans import catalogue, models


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_csv_round_trip_loses_nothing(spark, medium):
    back = catalogue.csv_round_trip(spark, medium)
    raw = catalogue.raw_books(spark, medium)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_every_raw_rating_is_kept_or_quarantined(spark, small):
    raw = catalogue.raw_ratings(spark, small).count()
    from folio.operators import cleaning
    result = cleaning.clean_events(catalogue.raw_ratings(spark, small))
    kept = result.clean.agg(F.sum("copies")).first()[0]
    assert kept + result.quarantine.count() == raw
    assert catalogue.ratings_clean(spark, small).filter(~F.col("rating").between(1, 10)).count() == 0


def test_model_gates_and_reload(spark, medium):
    factor = models.factor_model_train(spark, medium).first()
    assert factor.mae_test <= 1.3 and factor.mae_test < factor.mae_global_mean
    gate = models.factor_model_gate(spark, medium).first()
    assert gate.passed and gate.n_pairs == factor.n_test
    assert gate.mae == pytest.approx(factor.mae_test, abs=1e-9)
    linear = models.mean_rating_model_train(spark, medium).first()
    assert linear.mae_test <= 1.5 and linear.mae_test < linear.mae_mean_target
    lgate = models.mean_rating_model_gate(spark, medium).first()
    assert lgate.passed and lgate.n_books == linear.n_test_books
    assert lgate.mae == pytest.approx(linear.mae_test, abs=1e-9)
    reload = {r.model: r for r in models.model_reload_scores(spark, medium).collect()}
    assert reload["factor"].max_abs_diff <= 1e-12 and reload["linear"].max_abs_diff <= 1e-12
    bands = models.factor_model_by_activity(spark, medium).collect()
    assert sum(b.n_test for b in bands) == factor.n_test
    assert {b.band for b in bands} <= {"0", "1", "2-5", "6-20", ">20"}
    preds = models.factor_model_predict(spark, medium)
    assert preds.filter(F.col("prediction").isNull() | F.isnan("prediction")
                        | ~F.col("prediction").between(1, 10)).count() == 0


def test_recommendation_laws(spark, small):
    recs = models.personal_recommendations(spark, small)
    events = catalogue.events(spark, small).select("user_id", "isbn")
    assert recs.join(events, ["user_id", "isbn"], "left_semi").count() == 0
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        assert all(a.score > b.score or (a.score == b.score and a.isbn < b.isbn) for a, b in zip(items, items[1:]))
    catalogue_size = catalogue.catalogue(spark, small).count()
    assert all(len(v) == 10 for v in by_user.values()) or catalogue_size < 10
