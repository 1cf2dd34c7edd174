"""Biased matrix factorization of explicit ratings.

The model predicts ``r = mu + b_user + b_book + p_user . q_book``, fitted to
observed ratings only. The biases are shrunk averages computed with
``groupBy``: ``b_book = sum(r - mu) / (n_book + 10)``, then
``b_user = sum(r - mu - b_book) / (n_user + 15)``; MLlib's ALS fits the
factors to what remains. Predictions are clipped to the rating scale; an
unseen reader or book contributes no bias and no factor term.

ALS needs 32-bit ids, so readers and books are numbered densely through
lookup tables written into the model folder together with the biases, the
global mean and the ALS factors.
"""

from __future__ import annotations

import json

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.features import dense_index
from folio.operators.groups import with_group_stats
from folio.session import checkpoint_root
from folio.sources.tables import read_text_file, write_table, write_text_file

BOOK_SHRINK = 10
USER_SHRINK = 15
RATINGS_A_BLOCK = 250_000
LEAST_BLOCKS = 8


class FactorModel:
    """Global mean, shrunk biases, id maps and ALS factors of one fit."""

    SETTINGS = {"rank": 10, "reg": 0.1, "max_iter": 10, "seed": 42, "book_shrink": BOOK_SHRINK,
                "user_shrink": USER_SHRINK, "ratings_a_block": RATINGS_A_BLOCK}

    def __init__(self, mu: float, lo: float, hi: float, user_bias: DataFrame, book_bias: DataFrame,
                 als: ALSModel):
        self.mu, self.lo, self.hi = mu, lo, hi
        self.user_bias = user_bias  # user_id, uid, n, bias
        self.book_bias = book_bias  # isbn, iid, n, bias
        self.als = als

    # ---------------------------------------------------------------- fit
    @staticmethod
    def biases(train: DataFrame) -> tuple[float, DataFrame, DataFrame]:
        """Global mean and the shrunk book and reader biases of ``(user_id, isbn, rating)`` rows."""
        mu = train.agg(F.avg("rating")).first()[0]
        book = (train.groupBy("isbn")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating") - F.lit(mu)).alias("s"))
                .select("isbn", "n", (F.col("s") / (F.col("n") + BOOK_SHRINK)).alias("bias")))
        user = (with_group_stats(train, book.withColumnRenamed("bias", "bb"), ["isbn"], ["bb"])
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("rating") - F.lit(mu) - F.col("bb")).alias("s"))
                .select("user_id", "n", (F.col("s") / (F.col("n") + USER_SHRINK)).alias("bias")))
        return mu, user, book

    @classmethod
    def fit(cls, train: DataFrame, folder: str | None, rank: int = 10, reg: float = 0.1, max_iter: int = 10,
            seed: int = 42, lo: float = 1.0, hi: float = 10.0,
            ids: tuple[DataFrame, DataFrame] | None = None) -> "FactorModel":
        """Fit on ``(user_id, isbn, rating)`` rows.

        With a ``folder`` every part is written there and the model is read
        back from it; without one (cross-validation) the parts stay cached.
        ``ids`` may supply ready ``(user_id, uid)`` and ``(isbn, iid)`` maps
        covering the rows, so several fits on subsets share one numbering.
        """
        spark = train.sparkSession
        checkpoint_root(spark)
        mu, user, book = cls.biases(train)
        user_ids, book_ids = ids if ids is not None else (dense_index(user, "user_id", "uid"),
                                                          dense_index(book, "isbn", "iid"))
        users = user.join(user_ids, "user_id")
        books = book.join(book_ids, "isbn")
        if folder is not None:
            write_table(users, f"{folder}/user_bias")
            write_table(books, f"{folder}/book_bias")
            users = spark.read.parquet(f"{folder}/user_bias")
            books = spark.read.parquet(f"{folder}/book_bias")
        else:
            users, books = users.persist(), books.persist()
        residual = (train.join(users.select("user_id", "uid", F.col("bias").alias("bu")), "user_id")
                    .join(books.select("isbn", "iid", F.col("bias").alias("bi")), "isbn")
                    .select("uid", "iid", (F.col("rating") - F.lit(mu) - F.col("bu") - F.col("bi")).alias("r")))
        ratings = users.agg(F.sum("n")).first()[0] or 0
        blocks = max(LEAST_BLOCKS, ratings // RATINGS_A_BLOCK)
        als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="uid", itemCol="iid",
                  ratingCol="r", coldStartStrategy="nan", numUserBlocks=blocks, numItemBlocks=blocks,
                  checkpointInterval=5, nonnegative=False, implicitPrefs=False)
        model = als.fit(residual)
        if folder is None:
            return cls(mu, lo, hi, users, books, model)
        model.write().overwrite().save(f"{folder}/als")
        write_text_file(spark, f"{folder}/meta.json", json.dumps({"mu": mu, "lo": lo, "hi": hi}))
        return cls.load(spark, folder)

    def release(self) -> None:
        """Drop cached parts of an in-memory fit."""
        self.user_bias.unpersist()
        self.book_bias.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FactorModel":
        meta = json.loads(read_text_file(spark, f"{folder}/meta.json"))
        return cls(meta["mu"], meta["lo"], meta["hi"], spark.read.parquet(f"{folder}/user_bias"),
                   spark.read.parquet(f"{folder}/book_bias"),
                   ALSModel.read().session(spark).load(f"{folder}/als"))

    # ------------------------------------------------------------ predict
    def predict(self, pairs: DataFrame, out: str = "prediction") -> DataFrame:
        """Add ``out`` to ``(user_id, isbn, ...)`` rows: never NULL or NaN, within the scale."""
        ub = self.user_bias.select("user_id", "uid", F.col("bias").alias("_bu"))
        bb = self.book_bias.select("isbn", "iid", F.col("bias").alias("_bi"))
        keyed = (pairs.join(ub, "user_id", "left").join(bb, "isbn", "left")
                 .withColumn("uid", F.coalesce("uid", F.lit(-1)))
                 .withColumn("iid", F.coalesce("iid", F.lit(-1))))
        scored = self.als.setPredictionCol("_f").transform(keyed)
        raw = (F.lit(self.mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0))
               + F.nanvl(F.col("_f").cast("double"), F.lit(0.0)))
        clipped = F.least(F.greatest(raw, F.lit(self.lo)), F.lit(self.hi))
        return scored.withColumn(out, clipped).drop("uid", "iid", "_bu", "_bi", "_f")
