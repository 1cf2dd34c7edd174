"""Ingestion jobs and reports over the book catalogue and the rating events.

``books_ingest`` and ``ratings_ingest`` write their clean and quarantine
tables under the session's output folder and return the clean table read
back from storage. The reports recompute the clean views from the raw
tables, so each one can run alone; they pre-aggregate events per book or
per (month, book) before joining the catalogue, so the join sees one row per
key instead of one per event even when a single book draws a large share of
all events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio.functions.isbn import with_isbn_key
from folio.functions.text import name_key
from folio.operators import cleaning, distribution, moments, upsert
from folio.operators.groups import with_group_stats
from folio.operators.similar_items import similar_items
from folio.sources import csv
from folio.sources.tables import fingerprint, job_folder, read_table, write_table


def raw_books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def raw_ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_ratings")


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_catalogue(raw_books(spark, root)).clean


def events(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.events_only(raw_ratings(spark, root))


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_ratings(raw_ratings(spark, root))


# ---------------------------------------------------------------- ingestion

def books_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate and tidy the raw catalogue, one row per ISBN; writes clean and quarantine tables."""
    out = job_folder(spark, "books_ingest", fingerprint(spark, root, ["books"]))
    result = cleaning.clean_catalogue(raw_books(spark, root))
    write_table(result.clean, f"{out}/catalogue")
    write_table(result.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalogue")


def ratings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate raw rating rows, collapse re-deliveries, write clean events, quarantine and counts."""
    out = job_folder(spark, "ratings_ingest", fingerprint(spark, root, ["book_ratings"]))
    raw = raw_ratings(spark, root)
    result = cleaning.clean_events(raw)
    write_table(result.clean, f"{out}/events")
    write_table(result.quarantine, f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/events")
    kept = written.agg(F.count(F.lit(1)), F.coalesce(F.sum("copies"), F.lit(0))).first()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    report = spark.createDataFrame(
        [(kept[1] + quarantined, kept[0], kept[1] - kept[0], quarantined)],
        "read long, kept long, collapsed long, quarantined long")
    write_table(report, f"{out}/report")
    return written.drop("copies")


def ratings_clean(spark: SparkSession, root: str) -> DataFrame:
    """Explicit ratings 1-10 with valid keys, one averaged rating per reader and book."""
    return ratings(spark, root)


# ------------------------------------------------------------------ reports

def user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: events, implicit events, rated books, mean rating and active period."""
    ev = events(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("implicit"), 1)).alias("n_implicit"),
        F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at"))
    rt = ratings(spark, root).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rated_books"), F.avg("rating").alias("mean_rating"))
    return (ev.join(rt, "user_id", "left")
            .select("user_id", "n_events", "n_implicit",
                    F.coalesce("n_rated_books", F.lit(0)).alias("n_rated_books"),
                    "mean_rating", "first_rated_at", "last_rated_at"))


def _readers_per_book(ev: DataFrame) -> DataFrame:
    """Distinct readers per book: de-duplicate (book, reader) first, then count."""
    return (ev.select("isbn", "user_id").distinct()
            .groupBy("isbn").agg(F.count(F.lit(1)).alias("readers")))


def book_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue book with its clean ratings, implicit events and distinct readers."""
    cat = catalogue(spark, root).select("isbn", "title")
    ev = events(spark, root)
    implicit = ev.groupBy("isbn").agg(F.count(F.when(F.col("implicit"), 1)).alias("n_implicit"))
    readers = _readers_per_book(ev)
    rt = ratings(spark, root).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                  F.avg("rating").alias("mean_rating"))
    return (cat.join(rt, "isbn", "left").join(implicit, "isbn", "left").join(readers, "isbn", "left")
            .select("isbn", "title", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    "mean_rating", F.coalesce("n_implicit", F.lit(0)).alias("n_implicit"),
                    F.coalesce("readers", F.lit(0)).alias("readers")))


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank; sort + limit runs as a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def popular_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` books with the most distinct readers, explicit or implicit."""
    readers = _readers_per_book(events(spark, root))
    top = _top(readers, [F.col("readers").desc(), F.col("isbn").asc()], k)
    titles = catalogue(spark, root).select("isbn", "title")
    return top.join(titles, "isbn", "left").select("rank", "isbn", "title", "readers")


def best_rated_books(spark: SparkSession, root: str, k: int = 10, min_ratings: int = 20) -> DataFrame:
    """The ``k`` best-rated books among those with at least ``min_ratings`` clean ratings."""
    per_book = (ratings(spark, root).groupBy("isbn")
                .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))
                .filter(F.col("n_ratings") >= min_ratings))
    top = _top(per_book, [F.col("mean_rating").desc(), F.col("n_ratings").desc(), F.col("isbn").asc()], k)
    return top.select("rank", "isbn", "mean_rating", "n_ratings")


def book_rating_shape(spark: SparkSession, root: str, min_ratings: int = 10) -> DataFrame:
    """Spread, skewness and excess kurtosis of each book's ratings (books with enough ratings)."""
    s = moments.shape(ratings(spark, root), "rating", ["isbn"])
    return (s.filter(F.col("n") >= min_ratings)
            .select("isbn", "n", "mean", "m2", "skewness", "kurtosis"))


def _rated_in_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue books with each of their ratings and its number ``n`` of occurrences."""
    counted = ratings(spark, root).groupBy("isbn", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (counted.join(catalogue(spark, root), "isbn").withColumn("publisher_key", name_key("publisher"))
            .withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int")))


def publisher_rating_moments(spark: SparkSession, root: str) -> DataFrame:
    """Rating moments per publisher; case and spacing variants are one publisher."""
    s = moments.shape(_rated_in_catalogue(spark, root), "rating", ["publisher_key"], weight="n")
    return s.select("publisher_key", "n", "mean", "m2", "skewness", "kurtosis")


def publisher_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean clean rating per publisher and publication decade, with its books and ratings."""
    return _rated_in_catalogue(spark, root).groupBy("publisher_key", "decade").agg(
        F.countDistinct("isbn").alias("n_books"), F.sum("n").alias("n_ratings"),
        (F.sum(F.col("rating") * F.col("n")) / F.sum("n")).alias("mean_rating"))


def author_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per author: catalogue books, their clean ratings and the mean rating."""
    per_book = ratings(spark, root).groupBy("isbn").agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum("rating").alias("s"))
    books = catalogue(spark, root).select("isbn", name_key("author").alias("author_key"))
    return (books.join(per_book, "isbn", "left").groupBy("author_key")
            .agg(F.count(F.lit(1)).alias("n_books"),
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


def rating_distribution_by_decade(spark: SparkSession, root: str) -> DataFrame:
    """Counts of explicit rating values per publication decade, with each value's share."""
    per_book = (events(spark, root).filter(F.col("book_rating").between(1, 10))
                .groupBy("isbn", "book_rating").agg(F.count(F.lit(1)).alias("n")))
    books = catalogue(spark, root).select(
        "isbn", (F.col("year") - F.col("year") % 10).cast("int").alias("decade"))
    counts = (per_book.join(books, "isbn").groupBy("decade", "book_rating")
              .agg(F.sum("n").alias("n")))
    totals = counts.groupBy(F.col("decade").alias("d")).agg(F.sum("n").alias("total"))
    return (counts.join(totals, F.col("decade").eqNullSafe(F.col("d")))
            .select("decade", "book_rating", "n", (F.col("n") / F.col("total")).alias("share")))


def implicit_share_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Share of reader interactions per publisher that are implicit rather than rated."""
    per_book = events(spark, root).groupBy("isbn").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("implicit"), 1)).alias("imp"))
    books = catalogue(spark, root).select("isbn", name_key("publisher").alias("publisher_key"))
    return (per_book.join(books, "isbn").groupBy("publisher_key")
            .agg(F.sum("n").alias("events"), F.sum("imp").alias("implicit_events"))
            .withColumn("implicit_share", F.col("implicit_events") / F.col("events")))


def mean_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Rated books, clean ratings and mean rating per publication year."""
    per_book = ratings(spark, root).groupBy("isbn").agg(F.count(F.lit(1)).alias("n"),
                                                        F.sum("rating").alias("s"))
    books = catalogue(spark, root).filter(F.col("year").isNotNull()).select("isbn", "year")
    return (per_book.join(books, "isbn").groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_books"), F.sum("n").alias("n_ratings"),
                 (F.sum("s") / F.sum("n")).alias("mean_rating")))


def _month(col: str):
    return F.to_date(F.date_trunc("month", F.col(col)))


def orphan_ratings_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month of event time: events whose book is missing from the clean catalogue."""
    per_month_book = (events(spark, root).groupBy(_month("rated_at").alias("month"), "isbn")
                      .agg(F.count(F.lit(1)).alias("n")))
    known = catalogue(spark, root).select("isbn", F.lit(True).alias("known"))
    flagged = per_month_book.join(known, "isbn", "left").withColumn("orphan", F.col("known").isNull())
    return (flagged.groupBy("month")
            .agg(F.sum("n").alias("events"),
                 F.coalesce(F.sum(F.when(F.col("orphan"), F.col("n"))), F.lit(0)).alias("orphan_events"),
                 F.count(F.when(F.col("orphan"), 1)).alias("distinct_orphan_isbns"))
            .select("month", "events", "orphan_events",
                    (F.col("orphan_events") / F.col("events")).alias("orphan_share"),
                    "distinct_orphan_isbns"))


def duplicate_books_report(spark: SparkSession, root: str) -> DataFrame:
    """ISBN keys held by two or more raw catalogue rows, and whether the copies agree."""
    raw = with_isbn_key(raw_books(spark, root).select(*cleaning.RAW_BOOK_COLUMNS), out="key")
    versions = (raw.filter(F.col("key").isNotNull())
                .groupBy("key", *cleaning.RAW_BOOK_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("key")
            .agg(F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_versions"))
            .filter(F.col("raw_rows") >= 2)
            .select(F.col("key").alias("isbn"), "raw_rows", "distinct_versions",
                    (F.col("distinct_versions") == 1).alias("exact_only")))


def late_rating_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month of event time: how late raw rating rows arrive."""
    raw = raw_ratings(spark, root).filter(F.col("rated_at").isNotNull())
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("rated_at")
    day_us = 86_400_000_000
    return (raw.select(_month("rated_at").alias("month"), delay_us.alias("d"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("d") > day_us, 1)).alias("late_rows"),
                 (F.max("d") / F.lit(float(day_us))).alias("max_delay_days"),
                 F.count(F.when(F.col("d") < 0, 1)).alias("negative_delay_rows"))
            .select("month", "n_rows", "late_rows",
                    (F.col("late_rows") / F.col("n_rows")).alias("late_share"),
                    "max_delay_days", "negative_delay_rows"))


def weekly_active_readers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and first-time readers and events per week (Monday) of event time."""
    ev = events(spark, root).select("user_id", F.to_date(F.date_trunc("week", "rated_at")).alias("week"))
    per_user_week = ev.groupBy("user_id", "week").agg(F.count(F.lit(1)).alias("n"))
    active = per_user_week.groupBy("week").agg(F.count(F.lit(1)).alias("active_readers"),
                                               F.sum("n").alias("events"))
    first = (per_user_week.groupBy("user_id").agg(F.min("week").alias("week"))
             .groupBy("week").agg(F.count(F.lit(1)).alias("new_readers")))
    return (active.join(first, "week", "left")
            .select("week", "active_readers", F.coalesce("new_readers", F.lit(0)).alias("new_readers"),
                    "events"))


def item_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each clean rating next to its book's mean rating over all readers (the regression target)."""
    rt = ratings(spark, root)
    means = rt.groupBy("isbn").agg(F.avg("rating").alias("book_mean"), F.count(F.lit(1)).alias("n"))
    return with_group_stats(rt, means, ["isbn"], ["book_mean"]).select("user_id", "isbn", "rating", "book_mean")


def ratings_core(spark: SparkSession, root: str, by_reader: int = 5, by_book: int = 5) -> DataFrame:
    """Clean ratings of readers and books with enough ratings among themselves."""
    return cleaning.supported_ratings(ratings(spark, root), by_reader, by_book)


def item_rating_count(spark: SparkSession, root: str) -> DataFrame:
    """Per book: clean explicit ratings and distinct readers with an implicit interaction."""
    rt = ratings(spark, root).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_ratings"))
    imp = (events(spark, root).filter(F.col("implicit")).select("isbn", "user_id").distinct()
           .groupBy("isbn").agg(F.count(F.lit(1)).alias("n_implicit")))
    return (rt.join(imp, "isbn", "full")
            .select("isbn", F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    F.coalesce("n_implicit", F.lit(0)).alias("n_implicit")))


def approx_distinct_raters(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct readers per book; repeats never raise it.

    The sketches grow with a book's readers up to their full size, so the many
    books with few readers take few bytes, and their counts are all but exact.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg("user_id", F.lit(registers))
    return (events(spark, root).groupBy("isbn")
            .agg(F.hll_sketch_estimate(sketch).cast("long").alias("readers_estimate")))


def approx_book_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each book's clean ratings (rank error 0.01)."""
    q = distribution.approx_quantiles(ratings(spark, root), "rating", ["isbn"], [0.5, 0.9],
                                      rank_error=0.01)
    return q.select("isbn", "n", F.col("q0").alias("p50"), F.col("q1").alias("p90"))


def similar_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every catalogue book, the ``k`` books that share its readers most closely."""
    known = catalogue(spark, root).select("isbn")
    read = events(spark, root).select("user_id", "isbn").distinct().join(known, "isbn", "left_semi")
    path = f"{job_folder(spark, 'similar_books', fingerprint(spark, root, ['books', 'book_ratings']))}/readers"
    write_table(read, path)
    return similar_items(spark.read.parquet(path), k)


# ------------------------------------------------------- files and merges

BOOK_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in cleaning.RAW_BOOK_COLUMNS])


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw catalogue as header CSV and read it back with a declared all-string schema."""
    out = job_folder(spark, "csv_round_trip", fingerprint(spark, root, ["books"]))
    csv.write_csv(raw_books(spark, root).select(*cleaning.RAW_BOOK_COLUMNS), f"{out}/books_csv")
    return csv.read_csv(spark, f"{out}/books_csv", BOOK_SCHEMA)


def _merge_months(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Current-ratings table under ``out``, merged month by month of arrival."""
    result = cleaning.clean_events(raw)
    write_table(result.quarantine, f"{out}/quarantine")
    return upsert.run(spark, result.clean.withColumn("month", _month("loaded_at")), "month", f"{out}/current")


def ratings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge clean events month by month (of arrival) into the current-ratings table."""
    out = job_folder(spark, "ratings_upsert", fingerprint(spark, root, ["book_ratings"]))
    return _merge_months(spark, raw_ratings(spark, root), out)


def ratings_merge_delivery(spark: SparkSession, root: str, since: str = "2004-09-01") -> DataFrame:
    """Merge the rating rows loaded from ``since`` on into the table of all earlier ones; report what changed."""
    out = job_folder(spark, "ratings_merge_delivery", f"{fingerprint(spark, root, ['book_ratings'])}-{since}")
    raw, start = raw_ratings(spark, root), F.lit(since).cast("timestamp")
    name = f"from {since}"
    if name not in upsert.committed_batches(spark, f"{out}/current")[1]:
        _merge_months(spark, raw.filter(F.col("loaded_at") < start), out)
    delivery = cleaning.clean_events(raw.filter(F.col("loaded_at") >= start))
    write_table(delivery.quarantine, f"{out}/delivery_quarantine")
    return upsert.merge_delivery(spark, delivery.clean, f"{out}/current", name)
