"""Catalogue reports on small tables worked out by hand."""

import datetime as dt

import pytest

from folio.operators.cleaning import RAW_BOOK_COLUMNS, supported_ratings
from folio.plans import catalogue

A, B, C, LOST = "0306406152", "0140449132", "0195153448", "0262033844"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up books and ratings; publishers differ in case and blanks only, one book is missing."""
    root = str(tmp_path_factory.mktemp("tables"))
    books = [(A, "First", "Ann", "1991", "Blue  House", None), (B, "Second", "Ann", "1998", "blue house", None),
             (C, "Third", "Bob", "2001", "Red", None), (C, "Third", "Bob", "2001", "Red", None)]
    spark.createDataFrame(books, ", ".join(f"{c} string" for c in RAW_BOOK_COLUMNS)).write.parquet(f"{root}/books.parquet")
    day = dt.datetime(2004, 3, 1)
    rows = [(1, A, 8), (2, A, 6), (3, A, 0), (1, B, 10), (2, C, 3), (3, C, 0), (4, C, 0), (4, LOST, 7), (4, LOST, 0), (5, A, 99)]
    ratings = [(u, b, r, day + dt.timedelta(hours=k), day + dt.timedelta(days=1)) for k, (u, b, r) in enumerate(rows)]
    spark.createDataFrame(ratings + ratings[:1], "user_id long, isbn string, book_rating int, rated_at timestamp, "
                          "loaded_at timestamp").write.parquet(f"{root}/book_ratings.parquet")
    return root


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_publisher_and_author_reports(spark, tables):
    assert found(catalogue.publisher_rating_moments(spark, tables), "publisher_key", "n", "mean") == {
        ("blue house", 3, 8.0), ("red", 1, 3.0)}
    assert found(catalogue.publisher_rating_trend(spark, tables), "publisher_key", "decade", "n_books", "n_ratings",
                 "mean_rating") == {("blue house", 1990, 2, 3, 8.0), ("red", 2000, 1, 1, 3.0)}
    assert found(catalogue.author_rating_stats(spark, tables), "author_key", "n_books", "n_ratings", "mean_rating") == {
        ("ann", 2, 3, 8.0), ("bob", 1, 1, 3.0)}


def test_item_and_distinct_reader_reports(spark, tables):
    assert found(catalogue.item_mean_rating(spark, tables), "user_id", "isbn", "book_mean") == {
        (1, A, 7.0), (2, A, 7.0), (1, B, 10.0), (2, C, 3.0), (4, LOST, 7.0)}
    assert found(catalogue.approx_distinct_raters(spark, tables), "isbn", "readers_estimate") == {
        (A, 3), (B, 1), (C, 3), (LOST, 1)}


@pytest.mark.parametrize("report, rows", [
    ("book_rating_summary", {(A, "First", 2, 7.0, 1, 3), (B, "Second", 1, 10.0, 0, 1), (C, "Third", 1, 3.0, 2, 3)}),
    ("popular_books", {(1, C, "Third", 3), (2, A, "First", 3), (3, B, "Second", 1), (4, LOST, None, 1)}),
    ("rating_distribution_by_decade", {(1990, 6, 1, 1 / 3), (1990, 8, 1, 1 / 3), (1990, 10, 1, 1 / 3), (2000, 3, 1, 1.0)}),
    ("implicit_share_by_publisher", {("blue house", 4, 1, 0.25), ("red", 3, 2, 2 / 3)}),
    ("mean_rating_by_year", {(1991, 1, 2, 7.0), (1998, 1, 1, 10.0), (2001, 1, 1, 3.0)}),
    ("orphan_ratings_report", {(dt.date(2004, 3, 1), 9, 2, 2 / 9, 1)}),
    ("duplicate_books_report", {(C, 2, 1, True)})])
def test_other_reports(spark, tables, report, rows):
    assert {tuple(r) for r in getattr(catalogue, report)(spark, tables).collect()} == rows


def test_support_is_counted_within_what_is_kept(spark):
    pairs = [(u, b) for u in (1, 2, 3) for b in "xyz"] + [(4, "x"), (4, "w"), (5, "w"), (5, "v")]
    frame = spark.createDataFrame([(u, b, 5.0) for u, b in pairs], "user_id long, isbn string, rating double")
    kept = supported_ratings(frame, 2, 2)
    assert found(kept, "user_id", "isbn", "reader_ratings", "book_ratings") == {(u, b, 3, 3) for u in (1, 2, 3) for b in "xyz"}
    assert supported_ratings(frame, 2, 9).count() == 0


def test_readers_of_little_read_books_are_counted_exactly(spark, tmp_path):
    day, books = dt.datetime(2004, 3, 1), [A, B, C, LOST]
    rows = [(reader + 1000 * k, book, 5, day, day) for k, book in enumerate(books) for reader in range(900 + 50 * k)]
    spark.createDataFrame(rows, "user_id long, isbn string, book_rating int, rated_at timestamp, loaded_at timestamp") \
        .write.parquet(f"{tmp_path}/book_ratings.parquet")
    assert found(catalogue.approx_distinct_raters(spark, str(tmp_path)), "isbn", "readers_estimate") == {
        (book, 900 + 50 * k) for k, book in enumerate(books)}
