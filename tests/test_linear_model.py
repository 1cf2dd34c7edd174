"""The linear model of mean ratings: its minimum, and the steps it takes to get there."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from folio.operators import features, linear_model


def test_many_rare_authors_need_few_steps_to_the_exact_minimum(spark):
    draw = np.random.default_rng(7)
    n, authors, publishers, reg = 3000, 900, 5, 0.01
    author, publisher = np.minimum(draw.geometric(0.005, n) - 1, authors - 1), draw.integers(0, publishers, n)
    author[:authors] = np.arange(authors)
    word, year = draw.integers(0, 40, n), draw.normal(size=n)
    y = 6 + draw.normal(size=authors)[author] + 0.3 * year + 0.5 * (word == 3) + draw.normal(size=n)
    rows = [(Vectors.sparse(features.VOCAB_SIZE, [int(word[i])], [1.0]), int(author[i]), int(publisher[i]),
             float(year[i]), 0.0, float(y[i])) for i in range(n)]
    table = spark.createDataFrame(rows, ["title_vec", "author_index", "publisher_index", "year_z", "n_ratings_z", "y"])
    model = linear_model.fit_scorer(table, reg)
    assert model.stages[-1].summary.totalIterations < 40

    x = np.hstack([np.eye(40)[word], np.eye(authors)[author], np.eye(publishers)[publisher], year[:, None]])
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + n * reg / y.std(ddof=1) * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    found = [r.prediction for r in linear_model.score(model, table.coalesce(1)).select("prediction").collect()]
    assert np.sort(found) == pytest.approx(np.sort(centred @ weights + y.mean()), abs=1e-3)
