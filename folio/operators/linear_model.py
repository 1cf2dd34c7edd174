"""Linear model of a book's mean rating from its title, author, publisher and year.

Feature steps fitted on training books: the title vocabulary with idf, the
author and publisher category indices, and the year/count scaling
statistics. They turn a book table into the *feature table*: 1000 title
weights as a sparse vector ``title_vec``, ``author_index``,
``publisher_index``, ``year_z`` and ``n_ratings_z``. A saved MLlib
``PipelineModel`` scores a feature table: it one-hot encodes both indices
(an unseen index maps to the extra slot), assembles everything and applies
the fitted ``LinearRegressionModel``. The held-out feature file spreads the
title vector over 1000 columns ``t0000..t0999``; ``from_columns`` gathers
them back, so the reloaded pipeline scores the file without refitting.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import features
from folio.session import checkpoint_root
from folio.sources.tables import read_text_file, write_table, write_text_file

TITLE_COLUMNS = [f"t{i:04d}" for i in range(features.VOCAB_SIZE)]
OTHER_COLUMNS = ["author_index", "publisher_index", "year_z", "n_ratings_z"]
FEATURE_COLUMNS = TITLE_COLUMNS + OTHER_COLUMNS
# L2 penalty on the raw coefficients. The inputs are already on comparable
# scales (TF-IDF weights in [0, 1], one-hot indicators, z-scores), so the
# penalty is not standardized again.
DEFAULT_REG = 0.01


class FeatureSteps:
    """Fitted feature state: vocabulary, category tables and scaling statistics."""

    def __init__(self, vocab: DataFrame, authors: DataFrame, publishers: DataFrame, stats: dict):
        self.vocab, self.authors, self.publishers, self.stats = vocab, authors, publishers, stats

    @classmethod
    def fit(cls, train: DataFrame, folder: str) -> "FeatureSteps":
        """Fit on training books (``isbn, tokens, author, publisher, year, n_ratings``)."""
        spark = train.sparkSession
        write_table(features.vocabulary(train), f"{folder}/vocabulary")
        write_table(features.dense_index(train, "author"), f"{folder}/authors")
        write_table(features.dense_index(train, "publisher"), f"{folder}/publishers")
        year_mean = train.agg(F.avg("year")).first()[0]
        filled = train.withColumn("year", F.coalesce(F.col("year").cast("double"), F.lit(year_mean)))
        stats = features.scale_stats(filled, ["year", "n_ratings"])
        authors = spark.read.parquet(f"{folder}/authors")
        publishers = spark.read.parquet(f"{folder}/publishers")
        meta = {"year_fill": year_mean, "stats": stats,
                "n_authors": authors.count(), "n_publishers": publishers.count()}
        write_text_file(spark, f"{folder}/steps.json", json.dumps(meta))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSteps":
        meta = json.loads(read_text_file(spark, f"{folder}/steps.json"))
        return cls(spark.read.parquet(f"{folder}/vocabulary"), spark.read.parquet(f"{folder}/authors"),
                   spark.read.parquet(f"{folder}/publishers"), meta)

    def transform(self, books: DataFrame) -> DataFrame:
        """Books (with ``tokens``) to the feature table; keeps ``isbn`` and ``y`` when present."""
        vocab = self.vocab.orderBy("rank").collect()
        terms = features.padded_terms([r["term"] for r in vocab])
        idf = [r["idf"] for r in vocab] + [0.0] * (features.VOCAB_SIZE - len(vocab))
        vec = features.title_vectors(books, terms, idf)
        enc = features.encode(vec, "author", self.authors, self.stats["n_authors"], "author_index")
        enc = features.encode(enc, "publisher", self.publishers, self.stats["n_publishers"], "publisher_index")
        s = self.stats["stats"]
        year = F.coalesce(F.col("year").cast("double"), F.lit(self.stats["year_fill"]))
        keep = [c for c in ["isbn", "is_test", "y"] if c in books.columns]
        return enc.select(*keep, "title_vec", "author_index", "publisher_index",
                          features.zscore(year, *s["year"]).alias("year_z"),
                          features.zscore(F.col("n_ratings").cast("double"), *s["n_ratings"]).alias("n_ratings_z"))

    def sizes(self) -> tuple[int, int]:
        return self.stats["n_authors"], self.stats["n_publishers"]


def to_columns(table: DataFrame) -> DataFrame:
    """Feature table with the title vector spread over ``t0000..t0999`` (the held-out file form)."""
    arr = vector_to_array(F.col("title_vec"))
    others = [c for c in table.columns if c != "title_vec"]
    keys = [c for c in others if c not in OTHER_COLUMNS]
    return table.select(*[c for c in keys if c != "y"],
                        *[F.get(arr, i).alias(name) for i, name in enumerate(TITLE_COLUMNS)],
                        *OTHER_COLUMNS, *(["y"] if "y" in table.columns else []))


def from_columns(table: DataFrame) -> DataFrame:
    """Inverse of ``to_columns``: gather the title columns back into ``title_vec``."""
    assembled = VectorAssembler(inputCols=TITLE_COLUMNS, outputCol="title_vec").transform(table)
    return assembled.drop(*TITLE_COLUMNS)


def input_pipeline() -> Pipeline:
    """Unfitted pipeline from a feature table (with ``title_vec``) to one vector, a constant 1 at its end."""
    onehot = OneHotEncoder(inputCols=["author_index", "publisher_index"],
                           outputCols=["author_vec", "publisher_vec"], dropLast=False, handleInvalid="keep")
    constant = SQLTransformer(statement="SELECT *, 1.0D AS constant FROM __THIS__")
    assemble = VectorAssembler(inputCols=["title_vec", "author_vec", "publisher_vec", "year_z", "n_ratings_z", "constant"],
                               outputCol="features")
    return Pipeline(stages=[onehot, constant, assemble])


def _weighted(rows: DataFrame, size: int, y: Column, weight: Column) -> DataFrame:
    """Rows for the regression; of the vector's attributes only their number is kept, not a name for each category."""
    features = F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": size}})
    return rows.select(features, y.cast("double").alias("y"), weight.cast("double").alias("weight"))


def fit_scorer(table: DataFrame, reg: float = DEFAULT_REG) -> PipelineModel:
    """Fit the scoring pipeline on a training feature table.

    The one-hot sizes come from the training indices (every training
    category occurs there), so an unseen index lands in the extra slot.

    The L2 penalty enters as one weighted row for each coefficient, with a 1
    in its place and the target 0. That has the same minimum as a penalty term,
    but the solver then scales rare categories by their penalty too, and needs
    a few steps where it took hundreds. The constant has no such row: it is the
    intercept. As in MLlib, the penalty is relative to the target's deviation.
    """
    spark = table.sparkSession
    checkpoint_root(spark)
    inputs = input_pipeline().fit(table)
    rows = inputs.transform(table)
    size = rows.select("features").first()[0].size
    n, spread = table.agg(F.count("y"), F.stddev_samp("y")).first()
    places = spark.range(size)
    ones = OneHotEncoder(inputCol="id", outputCol="features", dropLast=False).fit(places).transform(places)
    penalty = _weighted(ones.filter(F.col("id") < size - 1), size, F.lit(0), F.lit(n * reg / (spread or 1.0)))
    # Every step of the solver sends the lineage of its rows to the tasks, so it is cut here.
    train = _weighted(rows, size, F.col("y"), F.lit(1)).unionByName(penalty).checkpoint()
    lr = LinearRegression(featuresCol="features", labelCol="y", weightCol="weight", predictionCol="prediction",
                          regParam=0.0, fitIntercept=False, maxIter=200, tol=1e-9, solver="l-bfgs")
    return PipelineModel(stages=[*inputs.stages, lr.fit(train)])


def score(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Predictions for a feature table; every column but ``y`` (and keys) is an input."""
    return model.transform(table).drop("title_vec", "author_vec", "publisher_vec", "constant", "features")
