"""Book features for the mean-rating model and the split they are fitted on.

Everything that is learned (vocabulary, inverse document frequencies,
category indices, scaling statistics) is fitted on training books only and
kept as a table, so test books are scored with the training state unchanged.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.numeric import md5_bucket
from folio.functions.text import tokens as text_tokens
from folio.session import checkpoint_root

TEST_BUCKETS = 20
SEED = "42"
VOCAB_SIZE = 1000


# ------------------------------------------------------------------ split

def with_split(ratings: DataFrame) -> DataFrame:
    """Stable hash split: ``bucket`` per (reader, book), ``book_bucket`` per book, 20% test."""
    return (ratings.withColumn("bucket", md5_bucket("user_id", "isbn", seed=SEED))
            .withColumn("book_bucket", md5_bucket("isbn", seed=SEED))
            .withColumn("is_test", F.col("bucket") < TEST_BUCKETS))


def training_table(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per catalogue book with a clean rating: split, target y and base features."""
    per_book = ratings.groupBy("isbn").agg(F.avg("rating").alias("y"),
                                           F.count(F.lit(1)).alias("n_ratings"))
    return (per_book.join(catalogue.select("isbn", "title", "year", "author", "publisher"), "isbn")
            .withColumn("is_test", md5_bucket("isbn", seed=SEED) < TEST_BUCKETS)
            .withColumn("book_bucket", md5_bucket("isbn", seed=SEED)))


# ------------------------------------------------------------------- text

def normalize_titles(books: DataFrame, title: str = "title") -> DataFrame:
    """Add ``tokens`` (letter-digit runs, lower case, English stop words removed) and ``norm_title``."""
    raw = books.withColumn("_raw_tokens", text_tokens(title))
    remover = StopWordsRemover(inputCol="_raw_tokens", outputCol="tokens",
                               stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                               caseSensitive=False)
    out = remover.transform(raw).drop("_raw_tokens")
    return out.withColumn("norm_title", F.array_join("tokens", " "))


def _terms(col: Column) -> Column:
    """Vocabulary candidates of a token list: one-character tokens dropped."""
    return F.filter(col, lambda t: F.length(t) > 1)


def vocabulary(train_books: DataFrame, size: int = VOCAB_SIZE) -> DataFrame:
    """The ``size`` most used title terms of the training books with df and idf.

    ``idf = ln((1 + N) / (1 + df)) + 1`` with N training books. Ranking is by
    occurrences descending, then term in binary order; sort + limit runs as a
    distributed top-k, so only the kept terms reach one task.
    """
    n_books = train_books.count()
    per_book = (train_books.select("isbn", F.explode(_terms(F.col("tokens"))).alias("term"))
                .groupBy("isbn", "term").agg(F.count(F.lit(1)).alias("uses")))
    per_term = per_book.groupBy("term").agg(F.sum("uses").alias("occurrences"),
                                            F.count(F.lit(1)).alias("df"))
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    top = per_term.orderBy(*order).limit(size)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .withColumn("idf", F.log((F.lit(1.0) + n_books) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
            .select("term", "rank", "occurrences", "df", "idf"))


def tfidf_long(books: DataFrame, vocab: DataFrame) -> DataFrame:
    """L2-normalized TF-IDF weights per book and vocabulary term (terms with a count only).

    The vocabulary has at most ``VOCAB_SIZE`` rows, so it is broadcast; each
    book's terms are regrouped by book (bounded by the title length) to
    normalize.
    """
    toks = books.select("isbn", F.explode("tokens").alias("term"))
    matched = toks.join(F.broadcast(vocab.select("term", "idf")), "term")
    counts = matched.groupBy("isbn", "term").agg((F.count(F.lit(1)) * F.first("idf")).alias("raw"))
    per_book = counts.groupBy("isbn").agg(F.collect_list(F.struct("term", "raw")).alias("e"))
    norm = F.sqrt(F.aggregate("e", F.lit(0.0), lambda acc, s: acc + s["raw"] * s["raw"]))
    return (per_book.withColumn("norm", norm)
            .select("isbn", "norm", F.explode("e").alias("s"))
            .select("isbn", F.col("s.term").alias("term"), (F.col("s.raw") / F.col("norm")).alias("weight")))


def padded_terms(vocab_terms: list[str], size: int = VOCAB_SIZE) -> list[str]:
    """Vocabulary in rank order, padded to ``size`` with terms no title can produce.

    Tokens are runs of letters and digits, so a term containing ``#`` never
    matches; padding keeps the title vector exactly ``size`` wide.
    """
    return list(vocab_terms) + [f"#pad{i:04d}" for i in range(size - len(vocab_terms))]


def title_vectors(books: DataFrame, terms: list[str], idf: list[float], out: str = "title_vec") -> DataFrame:
    """Sparse TF-IDF title vectors of width ``len(terms)``, computed in the JVM.

    ``CountVectorizerModel`` counts vocabulary terms, the counts are scaled by
    the idf and each vector is divided by its Euclidean norm (an empty vector
    stays zero).
    """
    counter = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="_counts")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_raw")
    norm = Normalizer(p=2.0, inputCol="_raw", outputCol=out)
    return norm.transform(scale.transform(counter.transform(books))).drop("_counts", "_raw")


# ------------------------------------------------------------- categories

def dense_index(values: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Number the distinct values of ``col`` from 0 in binary order, without a single-task sort.

    Values are range-partitioned and sorted within partitions; each row's
    position in its partition comes from ``monotonically_increasing_id`` and
    each partition's offset from the counts of the partitions before it.
    """
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    ordered = (distinct.repartitionByRange(col).sortWithinPartitions(col)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Both reads below must see the same partitions, so these are stored first.
    checkpoint_root(values.sparkSession)
    ordered = ordered.checkpoint()
    # One row per partition; the offsets window therefore never sees more
    # rows than there are partitions.
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    off = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(off), "_pid")
            .select(col, (F.col("_off") + F.col("_local")).cast("int").alias(out)))


def encode(df: DataFrame, col: str, index: DataFrame, n_categories: int, out: str) -> DataFrame:
    """Category index of ``col``; a value unseen in training gets ``n_categories``."""
    idx = index.select(F.col(col).alias("_v"), F.col("index").alias("_i"))
    return (df.join(idx, df[col] == idx["_v"], "left")
            .withColumn(out, F.coalesce(F.col("_i"), F.lit(n_categories)).cast("int"))
            .drop("_v", "_i"))


# ---------------------------------------------------------------- scaling

def scale_stats(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation of each column (one small aggregate)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    row = train.agg(*aggs).first()
    return {c: (row[f"{c}_mean"] or 0.0, row[f"{c}_std"] or 0.0) for c in cols}


def zscore(col: Column, mean: float, std: float) -> Column:
    """``(x - mean) / std``; a feature constant in training scores 0."""
    if std is None or std == 0 or math.isnan(std):
        return F.lit(0.0)
    return (col - F.lit(mean)) / F.lit(std)
