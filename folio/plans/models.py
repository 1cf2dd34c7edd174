"""Recommendation jobs: split, features, the factor and linear models, their
accuracy gates, tuning and personal recommendations.

Fitted models live under one folder per input fingerprint
(``<output>/models/<fingerprint>``): ``factor/`` holds the global mean,
biases, id maps and ALS factors; ``linear/`` holds the fitted feature steps
and the scoring pipeline; ``holdout/`` holds the two held-out CSV files the
gates read. A job that needs a model fits it once if the folder is empty
and otherwise loads it, so gates never refit.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.util import JavaMLReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.operators import features as feats
from folio.operators import linear_model as lin
from folio.operators.factor_model import FactorModel
from folio.operators.recommendations import recommend
from folio.plans import catalogue as cat
from folio.sources import csv
from folio.sources.tables import fingerprint, job_folder, path_exists, write_table, write_text_file

GATE_FACTOR = 1.3
GATE_LINEAR = 1.5
FOLDS = 3
FACTOR_GRID = [(r, g) for r in (10, 50, 100) for g in (0.02, 0.1)]
LINEAR_GRID = [0.0001, 0.001, 0.01, 0.1]
TOP_N = 10
PARALLEL_FITS = 4


# Settings that change a fit; they are part of the model folder's name so a
# changed setting never loads a model fitted under the old one.
MODEL_SETTINGS = {"linear_reg": lin.DEFAULT_REG, "linear_stages": "onehot,constant,assemble,regression",
                  "factor": FactorModel.SETTINGS}


def model_folder(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha1(json.dumps(MODEL_SETTINGS, sort_keys=True).encode()).hexdigest()[:8]
    return job_folder(spark, "models", f"{fingerprint(spark, root, ['books', 'book_ratings'])}-{tag}")


def _mae(df: DataFrame, actual: str, predicted: str = "prediction"):
    return F.avg(F.abs(F.col(actual) - F.col(predicted)))


# ------------------------------------------------------------- shared views

def _materialized(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    """A derived table written once per input under the model folder and read back.

    Several jobs start from the same split ratings and training books; writing
    them once cuts the lineage and saves recomputing the cleaning each time.
    """
    path = f"{model_folder(spark, root)}/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_table(build(), path)
    return spark.read.parquet(path)


def split_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _materialized(spark, root, "split_ratings", lambda: feats.with_split(cat.ratings(spark, root)))


def _train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    s = split_ratings(spark, root)
    return s.filter(~F.col("is_test")), s.filter(F.col("is_test"))


def _books(spark: SparkSession, root: str) -> DataFrame:
    """Training-table books with title tokens."""
    def build() -> DataFrame:
        table = feats.training_table(cat.catalogue(spark, root), split_ratings(spark, root))
        return feats.normalize_titles(table)
    return _materialized(spark, root, "training_books", build)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Every clean rating with its rating bucket, book bucket and test flag."""
    return split_ratings(spark, root).select("user_id", "isbn", "rating", "bucket", "book_bucket", "is_test")


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per rated catalogue book: split, mean-rating target and base features."""
    t = _books(spark, root)
    return t.select("isbn", "is_test", "y", "n_ratings", "year", "author", "publisher")


def title_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and normalized title of every catalogue book."""
    return feats.normalize_titles(cat.catalogue(spark, root)).select("isbn", "tokens", "norm_title")


def title_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 most used title terms of the training books, with df and idf."""
    return feats.vocabulary(_books(spark, root).filter(~F.col("is_test")))


def title_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Normalized TF-IDF weight of every book and vocabulary term it contains."""
    books = _books(spark, root)
    vocab = feats.vocabulary(books.filter(~F.col("is_test")))
    return feats.tfidf_long(books, vocab)


def categorical_encode(spark: SparkSession, root: str) -> DataFrame:
    """Author and publisher category indices learned from training books."""
    books = training_table(spark, root)
    train = books.filter(~F.col("is_test"))
    out = books
    for c in ["author", "publisher"]:
        index = feats.dense_index(train, c)
        out = feats.encode(out, c, index, index.count(), f"{c}_index")
    return out.select("isbn", "author_index", "publisher_index")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Year and rating count z-scored with training-book statistics."""
    books = training_table(spark, root)
    train = books.filter(~F.col("is_test"))
    year_mean = train.agg(F.avg("year")).first()[0]
    year = F.coalesce(F.col("year").cast("double"), F.lit(year_mean))
    filled = books.withColumn("year_f", year).withColumn("n_f", F.col("n_ratings").cast("double"))
    stats = feats.scale_stats(filled.filter(~F.col("is_test")), ["year_f", "n_f"])
    return filled.select("isbn", feats.zscore(F.col("year_f"), *stats["year_f"]).alias("year_z"),
                         feats.zscore(F.col("n_f"), *stats["n_f"]).alias("n_ratings_z"))


# ----------------------------------------------------------- factor model

def rating_biases(spark: SparkSession, root: str) -> DataFrame:
    """Global mean and shrunk book and reader biases of the training ratings."""
    train, _ = _train_test(spark, root)
    mu, user, book = FactorModel.biases(train)
    n = train.count()
    glob = spark.createDataFrame([("global", None, n, mu)], "kind string, entity string, n long, bias double")
    return glob.unionByName(
        book.select(F.lit("book").alias("kind"), F.col("isbn").alias("entity"), "n", "bias")).unionByName(
        user.select(F.lit("user").alias("kind"), F.col("user_id").cast("string").alias("entity"), "n", "bias"))


def bias_baseline_mae(spark: SparkSession, root: str) -> DataFrame:
    """Test error of the biases-only predictor mu + b_user + b_book, clipped to 1-10."""
    train, test = _train_test(spark, root)
    mu, user, book = FactorModel.biases(train)
    pred = (test.join(user.select("user_id", F.col("bias").alias("bu")), "user_id", "left")
            .join(book.select("isbn", F.col("bias").alias("bi")), "isbn", "left")
            .withColumn("prediction", F.least(F.greatest(
                F.lit(mu) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)), F.lit(1.0)), F.lit(10.0))))
    return pred.agg(F.count(F.lit(1)).alias("n_test"), _mae(pred, "rating").alias("mae"),
                    F.avg("prediction").alias("mean_prediction"))


def trivial_predictor_mae(spark: SparkSession, root: str) -> DataFrame:
    """Test error of the constant predictors for both gates."""
    train, test = _train_test(spark, root)
    mu = train.agg(F.avg("rating")).first()[0]
    g = test.agg(F.lit("global_mean").alias("predictor"), F.count(F.lit(1)).alias("n_test"),
                 F.lit(mu).alias("prediction"), F.avg(F.abs(F.col("rating") - F.lit(mu))).alias("mae"))
    books = training_table(spark, root)
    ybar = books.filter(~F.col("is_test")).agg(F.avg("y")).first()[0]
    b = books.filter("is_test").agg(F.lit("book_target_mean").alias("predictor"),
                                    F.count(F.lit(1)).alias("n_test"), F.lit(ybar).alias("prediction"),
                                    F.avg(F.abs(F.col("y") - F.lit(ybar))).alias("mae"))
    return g.unionByName(b)


def factor_model(spark: SparkSession, root: str) -> FactorModel:
    """The factor model fitted on the training ratings, fitted once per input."""
    folder = f"{model_folder(spark, root)}/factor"
    if not path_exists(spark, f"{folder}/_FITTED"):
        train, _ = _train_test(spark, root)
        FactorModel.fit(train.select("user_id", "isbn", "rating"), folder)
        write_text_file(spark, f"{folder}/_FITTED", "ok")
    return FactorModel.load(spark, folder)


def factor_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or load) the factor model, evaluate it on test ratings and write the metrics row."""
    train, test = _train_test(spark, root)
    model = factor_model(spark, root)
    scored = model.predict(test.select("user_id", "isbn", "rating"))
    metrics = scored.agg(F.count(F.lit(1)).alias("n_test"), _mae(scored, "rating").alias("mae_test"),
                         F.avg(F.abs(F.col("rating") - F.lit(model.mu))).alias("mae_global_mean"))
    n_train = train.count()
    row = metrics.select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "mae_test", "mae_global_mean")
    write_table(row, f"{model_folder(spark, root)}/factor_metrics")
    return spark.read.parquet(f"{model_folder(spark, root)}/factor_metrics")


def factor_model_predict(spark: SparkSession, root: str) -> DataFrame:
    """Prediction of every test (reader, book) pair, unseen readers and books included."""
    _, test = _train_test(spark, root)
    scored = factor_model(spark, root).predict(test.select("user_id", "isbn", "rating"))
    return scored.select("user_id", "isbn", "rating", "prediction")


# ----------------------------------------------------------- linear model

def linear_model(spark: SparkSession, root: str) -> tuple[lin.FeatureSteps, PipelineModel]:
    """Feature steps and scoring pipeline fitted on training books, fitted once per input."""
    folder = f"{model_folder(spark, root)}/linear"
    if not path_exists(spark, f"{folder}/_FITTED"):
        books = _books(spark, root)
        train = books.filter(~F.col("is_test"))
        steps = lin.FeatureSteps.fit(train, f"{folder}/steps")
        table = steps.transform(train)
        write_table(table, f"{folder}/train_features")
        scorer = lin.fit_scorer(spark.read.parquet(f"{folder}/train_features"))
        scorer.write().overwrite().save(f"{folder}/scorer")
        write_text_file(spark, f"{folder}/_FITTED", "ok")
    return lin.FeatureSteps.load(spark, f"{folder}/steps"), PipelineModel.load(f"{folder}/scorer")


def test_features(spark: SparkSession, root: str) -> DataFrame:
    steps, _ = linear_model(spark, root)
    return steps.transform(_books(spark, root).filter("is_test"))


def mean_rating_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or load) the mean-rating model on training books and evaluate it on test books."""
    books = training_table(spark, root)
    steps, scorer = linear_model(spark, root)
    scored = lin.score(scorer, test_features(spark, root))
    ybar = books.filter(~F.col("is_test")).agg(F.avg("y")).first()[0]
    n_train = books.filter(~F.col("is_test")).count()
    row = scored.agg(F.lit(n_train).cast("long").alias("n_train_books"),
                     F.count(F.lit(1)).alias("n_test_books"), _mae(scored, "y").alias("mae_test"),
                     F.avg(F.abs(F.col("y") - F.lit(ybar))).alias("mae_mean_target"))
    write_table(row, f"{model_folder(spark, root)}/linear_metrics")
    return spark.read.parquet(f"{model_folder(spark, root)}/linear_metrics")


def linear_model_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predicted mean rating of every test book."""
    _, scorer = linear_model(spark, root)
    return lin.score(scorer, test_features(spark, root)).select("isbn", "y", "prediction")


# --------------------------------------------------------- held-out files

def _holdout(spark: SparkSession, root: str) -> str:
    return f"{model_folder(spark, root)}/holdout"


def write_holdout(spark: SparkSession, root: str) -> str:
    """Write ratings_test and features_test as header CSV (replacing earlier files)."""
    folder = _holdout(spark, root)
    _, test = _train_test(spark, root)
    csv.write_csv(test.select("user_id", "isbn", "rating"), f"{folder}/ratings_test")
    table = lin.to_columns(test_features(spark, root)).select(*lin.FEATURE_COLUMNS, "y")
    csv.write_csv(table, f"{folder}/features_test")
    write_text_file(spark, f"{folder}/_WRITTEN", "ok")
    return folder


def holdout_export(spark: SparkSession, root: str) -> DataFrame:
    """Write both held-out files and report their rows and columns."""
    folder = write_holdout(spark, root)
    ratings = csv.read_csv_header(spark, f"{folder}/ratings_test")
    feats_df = csv.read_csv_header(spark, f"{folder}/features_test")
    rows = [("ratings_test", ratings.count(), len(ratings.columns)),
            ("features_test", feats_df.count(), len(feats_df.columns))]
    return spark.createDataFrame(rows, "file string, n_rows long, n_columns int")


def _ensure_holdout(spark: SparkSession, root: str) -> str:
    folder = _holdout(spark, root)
    if not path_exists(spark, f"{folder}/_WRITTEN"):
        write_holdout(spark, root)
    return folder


def factor_model_gate(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved factor model in a new session and score the held-out rating file."""
    factor_model(spark, root)
    folder = _ensure_holdout(spark, root)
    fresh = spark.newSession()
    model = FactorModel.load(fresh, f"{model_folder(spark, root)}/factor")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("isbn", T.StringType()),
                           T.StructField("rating", T.DoubleType())])
    held = csv.read_csv_by_position(fresh, f"{folder}/ratings_test", schema)
    scored = model.predict(held)
    return scored.agg(F.count(F.lit(1)).alias("n_pairs"), _mae(scored, "rating").alias("mae")) \
        .withColumn("passed", F.col("mae") <= GATE_FACTOR)


def mean_rating_model_gate(spark: SparkSession, root: str) -> DataFrame:
    """Reload the saved linear model in a new session and score the held-out feature file."""
    linear_model(spark, root)
    folder = _ensure_holdout(spark, root)
    fresh = spark.newSession()
    scorer = JavaMLReader(PipelineModel).session(fresh).load(f"{model_folder(spark, root)}/linear/scorer")
    schema = T.StructType([T.StructField(c, T.IntegerType() if c.endswith("_index") else T.DoubleType())
                           for c in lin.FEATURE_COLUMNS] + [T.StructField("y", T.DoubleType())])
    held = csv.read_csv_by_position(fresh, f"{folder}/features_test", schema)
    scored = lin.score(scorer, lin.from_columns(held))
    return scored.agg(F.count(F.lit(1)).alias("n_books"), _mae(scored, "y").alias("mae")) \
        .withColumn("passed", F.col("mae") <= GATE_LINEAR)


def model_reload_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score both test sets before and after reloading the models in a new session."""
    _, test = _train_test(spark, root)
    pairs = test.select("user_id", "isbn", "rating")
    factor = factor_model(spark, root)
    steps, scorer = linear_model(spark, root)
    fresh = spark.newSession()
    factor2 = FactorModel.load(fresh, f"{model_folder(spark, root)}/factor")
    scorer2 = JavaMLReader(PipelineModel).session(fresh).load(f"{model_folder(spark, root)}/linear/scorer")
    a = factor.predict(pairs).select("user_id", "isbn", F.col("prediction").alias("p1"))
    b = factor2.predict(pairs).select("user_id", "isbn", F.col("prediction").alias("p2"))
    fdiff = a.join(b, ["user_id", "isbn"]).agg(
        F.lit("factor").alias("model"), F.count(F.lit(1)).alias("n_scored"),
        F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_abs_diff"))
    table = test_features(spark, root)
    c = lin.score(scorer, table).select("isbn", F.col("prediction").alias("p1"))
    d = lin.score(scorer2, table).select("isbn", F.col("prediction").alias("p2"))
    ldiff = c.join(d, "isbn").agg(F.lit("linear").alias("model"), F.count(F.lit(1)).alias("n_scored"),
                                  F.max(F.abs(F.col("p1") - F.col("p2"))).alias("max_abs_diff"))
    return fdiff.unionByName(ldiff)


# ----------------------------------------------------------------- tuning

def _pick(rows: list[tuple], better) -> int:
    best = 0
    for i in range(1, len(rows)):
        if better(rows[i], rows[best]):
            best = i
    return best


def hyperparameter_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of each (rank, regularization) of the factor model on training ratings."""
    train, _ = _train_test(spark, root)
    train = (train.withColumn("fold", F.col("bucket") % FOLDS).select("user_id", "isbn", "rating", "fold")
             .persist())
    ids = (feats.dense_index(train, "user_id", "uid").persist(),
           feats.dense_index(train, "isbn", "iid").persist())

    def fold_error(task: tuple[int, float, int]) -> float:
        rank, reg, k = task
        model = FactorModel.fit(train.filter(F.col("fold") != k), None, rank=rank, reg=reg, ids=ids)
        scored = model.predict(train.filter(F.col("fold") == k))
        error = scored.agg(_mae(scored, "rating")).first()[0]
        model.release()
        return error

    tasks = [(rank, reg, k) for rank, reg in FACTOR_GRID for k in range(FOLDS)]
    # Independent fits run as concurrent Spark jobs, like CrossValidator's parallelism.
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        errors = list(pool.map(fold_error, tasks))
    results = [(rank, reg, sum(errors[i * FOLDS:(i + 1) * FOLDS]) / FOLDS)
               for i, (rank, reg) in enumerate(FACTOR_GRID)]
    best = _pick(results, lambda a, b: (a[2], a[0], -a[1]) < (b[2], b[0], -b[1]))
    rows = [(r, g, v, i == best) for i, (r, g, v) in enumerate(results)]
    return spark.createDataFrame(rows, "rank int, reg double, val_mae double, chosen boolean")


def linear_model_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated error of each L2 penalty of the linear model on training books.

    Each fold refits the vocabulary, category indices and scaling on its own
    training folds before fitting the regression.
    """
    books = _books(spark, root).filter(~F.col("is_test")).withColumn("fold", F.col("book_bucket") % FOLDS)
    scratch = f"{model_folder(spark, root)}/search_linear"

    def fold_errors(k: int) -> list[float]:
        fit_books = books.filter(F.col("fold") != k)
        val_books = books.filter(F.col("fold") == k)
        steps = lin.FeatureSteps.fit(fit_books, f"{scratch}/f{k}")
        write_table(steps.transform(fit_books), f"{scratch}/f{k}/fit_table")
        write_table(steps.transform(val_books), f"{scratch}/f{k}/val_table")
        fit_table = spark.read.parquet(f"{scratch}/f{k}/fit_table")
        val_table = spark.read.parquet(f"{scratch}/f{k}/val_table")
        scores = [lin.score(lin.fit_scorer(fit_table, reg), val_table) for reg in LINEAR_GRID]
        return [scored.agg(_mae(scored, "y")).first()[0] for scored in scores]

    # The solver's steps are short jobs that leave most of a cluster idle, so the folds run side by side.
    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        errors = dict(zip(LINEAR_GRID, zip(*pool.map(fold_errors, range(FOLDS)))))
    results = [(reg, sum(errors[reg]) / FOLDS) for reg in LINEAR_GRID]
    best = _pick(results, lambda a, b: (a[1], a[0]) < (b[1], b[0]))
    rows = [(g, v, i == best) for i, (g, v) in enumerate(results)]
    return spark.createDataFrame(rows, "reg double, val_mae double, chosen boolean")


# -------------------------------------------------------- recommendations

def personal_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-scoring unseen catalogue books per training reader; writes the table."""
    model = factor_model(spark, root)
    recs = recommend(model, cat.catalogue(spark, root), cat.events(spark, root), TOP_N)
    out = f"{model_folder(spark, root)}/recommendations"
    write_table(recs, out)
    return spark.read.parquet(out)


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the catalogue that anyone's list holds, and readers with a short list."""
    if not path_exists(spark, f"{model_folder(spark, root)}/recommendations/_SUCCESS"):
        personal_recommendations(spark, root)
    recs = spark.read.parquet(f"{model_folder(spark, root)}/recommendations")
    books = cat.catalogue(spark, root).agg(F.count(F.lit(1)).alias("catalogue_books"))
    listed = recs.agg(F.countDistinct("isbn").alias("recommended_books"))
    lists = (_train_test(spark, root)[0].select("user_id").distinct()
             .join(recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed")), "user_id", "left")
             .agg(F.count(F.lit(1)).alias("readers"),
                  F.count(F.when(F.coalesce("listed", F.lit(0)) < TOP_N, 1)).alias("short_readers")))
    return books.crossJoin(listed).crossJoin(lists).select(
        "catalogue_books", "recommended_books",
        (F.col("recommended_books") / F.col("catalogue_books")).alias("coverage"), "readers", "short_readers")


def factor_model_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Test error of the factor model by the reader's number of training ratings.

    Bands: ``0`` (reader unseen in training), ``1``, ``2-5``, ``6-20`` and
    ``>20``; the bands partition the test pairs, so their counts add up to the
    test size.
    """
    train, test = _train_test(spark, root)
    activity = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_train"))
    n = F.coalesce(F.col("n_train"), F.lit(0))
    band = (F.when(n == 0, F.lit("0")).when(n == 1, F.lit("1")).when(n <= 5, F.lit("2-5"))
            .when(n <= 20, F.lit("6-20")).otherwise(F.lit(">20")))
    scored = factor_model(spark, root).predict(test.select("user_id", "isbn", "rating"))
    banded = scored.join(activity, "user_id", "left").withColumn("band", band)
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("n_test"), _mae(banded, "rating").alias("mae"),
                                      F.avg("prediction").alias("mean_prediction"))
