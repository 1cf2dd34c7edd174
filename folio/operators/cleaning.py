"""Cleaning of the raw catalogue and rating events.

Three views of the raw data feed every downstream job:

* ``clean_events`` — validated rating events, one per distinct
  (reader, book, rating, event time), the earliest arrival kept. Bad rows go
  to a quarantine frame with the first reason that applies.
* ``clean_ratings`` — explicit ratings for modelling: valid book key,
  rating 1-10, exact repeats counted once, one averaged rating per reader
  and book.
* ``clean_catalogue`` — one row per valid ISBN with tidied text, a parsed
  year and the number of raw copies.

All three are aggregations with map-side partial aggregation, so a book that
holds a large share of all events is combined inside each task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions.isbn import with_isbn_key
from folio.functions.text import blank_to, unicode_trim
from folio.operators.groups import with_group_stats
from folio.session import checkpoint_root

RATING_MIN, RATING_MAX = 1, 10
EVENT_KEY = ["user_id", "isbn", "book_rating", "rated_at"]
RAW_RATING_COLUMNS = ["user_id", "isbn", "book_rating", "rated_at", "loaded_at"]
RAW_BOOK_COLUMNS = ["isbn", "book_title", "book_author", "year_of_publication", "publisher", "image_url"]
YEAR_MIN, YEAR_MAX = 1450, 2005


@dataclass
class Cleaned:
    """A clean frame together with the raw rows set aside and why."""

    clean: DataFrame
    quarantine: DataFrame


def event_reason(raw_isbn: Column, key: Column, rating: Column, rated_at: Column) -> Column:
    return (F.when(raw_isbn.isNull() | key.isNull(), F.lit("bad_isbn"))
            .when(rating.isNull(), F.lit("null_rating"))
            .when((rating < 0) | (rating > 10), F.lit("bad_rating"))
            .when(rated_at.isNull(), F.lit("null_rated_at")))


def validate_events(raw: DataFrame) -> DataFrame:
    """Raw rating rows with their ISBN key and the reason they are bad (NULL when good)."""
    return (with_isbn_key(raw.select(*RAW_RATING_COLUMNS))
            .withColumn("reason", event_reason(F.col("isbn"), F.col("isbn_key"),
                                               F.col("book_rating"), F.col("rated_at"))))


def collapse_events(valid: DataFrame) -> DataFrame:
    """Re-deliveries (same reader, key, rating and event time) become one event, earliest arrival kept."""
    return (valid.groupBy("user_id", F.col("isbn_key").alias("isbn"), "book_rating", "rated_at")
            .agg(F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("copies"))
            .withColumn("implicit", F.col("book_rating") == 0))


def clean_events(raw: DataFrame) -> Cleaned:
    staged = validate_events(raw)
    good = staged.filter(F.col("reason").isNull())
    events = collapse_events(good).select(*EVENT_KEY, "loaded_at", "implicit", "copies")
    quarantine = staged.filter(F.col("reason").isNotNull()).select(*RAW_RATING_COLUMNS, "reason")
    return Cleaned(events, quarantine)


def events_only(raw: DataFrame) -> DataFrame:
    """The clean event table without the bookkeeping column."""
    return clean_events(raw).clean.drop("copies")


def clean_ratings(raw: DataFrame, lowest: int = RATING_MIN, highest: int = RATING_MAX) -> DataFrame:
    """One averaged explicit rating per (user_id, isbn key), of those on the given scale.

    Rows equal in reader, key, rating and event time (NULL equal to NULL) count
    once. Rows are hash-partitioned on (user_id, isbn) once; both the
    de-duplication and the per-pair average reuse that partitioning, so the
    plan has a single exchange.
    """
    keyed = (with_isbn_key(raw.select("user_id", "isbn", "book_rating", "rated_at"))
             .select("user_id", F.col("isbn_key").alias("isbn"), "book_rating", "rated_at")
             .filter(F.col("isbn").isNotNull()
                     & F.col("book_rating").between(lowest, highest)))
    distinct = keyed.repartition("user_id", "isbn").dropDuplicates(EVENT_KEY)
    return (distinct.groupBy("user_id", "isbn")
            .agg(F.avg(F.col("book_rating").cast("double")).alias("rating"),
                 F.count(F.lit(1)).alias("n")))


def supported_ratings(ratings: DataFrame, by_reader: int, by_book: int) -> DataFrame:
    """The largest set of ratings in which every reader and every book keeps a minimum number.

    Each round drops the readers and books that are short of it, which can
    leave others short, until none is. Only those short go through the joins,
    so a much-rated book never gathers in one task.
    """
    checkpoint_root(ratings.sparkSession)
    kept = ratings.select("user_id", "isbn", "rating").checkpoint()
    while True:
        before = kept.count()
        for key, least in (("user_id", by_reader), ("isbn", by_book)):
            short = kept.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") < least)
            kept = kept.join(short, key, "left_anti")
        kept = kept.select("user_id", "isbn", "rating").checkpoint()
        if kept.count() == before:
            break
    for key, name in (("user_id", "reader_ratings"), ("isbn", "book_ratings")):
        kept = with_group_stats(kept, kept.groupBy(key).agg(F.count(F.lit(1)).alias(name)), [key], [name], size=name)
    return kept


def parse_year(col: Column | str) -> Column:
    y = unicode_trim(col)
    value = F.when(y.rlike(r"^[0-9]{1,4}$"), y.cast("int"))
    return F.when(value.between(YEAR_MIN, YEAR_MAX), value)


def validate_books(raw: DataFrame) -> DataFrame:
    title = unicode_trim(F.col("book_title"))
    reason = (F.when(F.col("isbn_key").isNull(), F.lit("bad_isbn"))
              .when(title.isNull() | (title == ""), F.lit("no_title")))
    return with_isbn_key(raw.select(*RAW_BOOK_COLUMNS)).withColumn("reason", reason)


def clean_catalogue(raw: DataFrame) -> Cleaned:
    """One row per valid ISBN key; copies counts the good raw rows with that key.

    Rows sharing a key collapse to the smallest by (title, author, publisher)
    in binary order, then year with NULL last: a ``min`` over a struct, which
    aggregates partially inside each task.
    """
    staged = validate_books(raw)
    good = staged.filter(F.col("reason").isNull()).select(
        F.col("isbn_key").alias("isbn"),
        unicode_trim("book_title").alias("title"),
        blank_to("book_author", "unknown").alias("author"),
        blank_to("publisher", "unknown").alias("publisher"),
        parse_year("year_of_publication").alias("year"))
    best = F.min(F.struct("title", "author", "publisher",
                          F.col("year").isNull().alias("no_year"), "year"))
    clean = (good.groupBy("isbn")
             .agg(best.alias("b"), F.count(F.lit(1)).alias("copies"))
             .select("isbn", "b.title", "b.author", "b.publisher", "b.year", "copies"))
    quarantine = staged.filter(F.col("reason").isNotNull()).select(*RAW_BOOK_COLUMNS, "reason")
    return Cleaned(clean, quarantine)
