import datetime as dt

from folio.functions.isbn import isbn_key
from folio.operators import cleaning

def t(day, hour=0):
    """A naive time on the session's UTC clock (the test process runs in UTC)."""
    return dt.datetime(2003, 5, day, hour)


def test_isbn_keys(spark):
    cases = {" 0-306-40615-2 ": "0306406152", '"0306406152"': "0306406152", "9780306406157": "0306406152",
             "9780306406158": None, "0306406153": None, "n/a": None, None: None, "080442957x": "080442957X",
             "０３０６４０６１５２": None, "9791234567896": None}
    df = spark.createDataFrame([(k,) for k in cases], "isbn string")
    got = {r.isbn: r.k for r in df.select("isbn", isbn_key("isbn").alias("k")).collect()}
    assert got == cases


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, isbn string, book_rating int, rated_at timestamp, "
                                       "loaded_at timestamp")


# Made-up rating events covering each validation path.
ROWS = [
    (1, "0306406152", 8, t(1), t(2)),
    (1, " 0-306-40615-2", 8, t(1), t(9)),      # re-delivery in another spelling
    (1, "0306406152", 6, t(3), t(4)),          # re-rating of the same book
    (2, "0306406152", 0, t(1), t(1)),          # implicit
    (2, "n/a", 5, t(1), t(1)),
    (3, "0306406152", None, t(1), t(1)),
    (3, "0306406152", 11, t(1), t(1)),
    (3, "0306406152", 7, None, t(1)),
    (4, "080442957x", 10, t(2), t(3)),
]


def test_events_and_quarantine(spark):
    result = cleaning.clean_events(_ratings(spark, ROWS))
    reasons = sorted(r.reason for r in result.quarantine.collect())
    assert reasons == ["bad_isbn", "bad_rating", "null_rated_at", "null_rating"]
    events = {(r.user_id, r.isbn, r.book_rating): r for r in result.clean.collect()}
    assert len(events) == 4
    first = events[(1, "0306406152", 8)]
    assert first.loaded_at == t(2) and first.copies == 2
    assert events[(2, "0306406152", 0)].implicit
    assert sum(r.copies for r in events.values()) + len(reasons) == len(ROWS)


def test_clean_ratings_average_and_keep_null_times(spark):
    got = {(r.user_id, r.isbn): (r.rating, r.n) for r in cleaning.clean_ratings(_ratings(spark, ROWS)).collect()}
    assert got == {(1, "0306406152"): (7.0, 2), (3, "0306406152"): (7.0, 1), (4, "080442957X"): (10.0, 1)}


def test_catalogue_collapse(spark):
    # Made-up catalogue rows with padding, blanks and a repeated key.
    books = spark.createDataFrame([
        ("0306406152", "  Zebra Tales ", " Ann  Lee ", "1999", "Pub A", "u1"),
        ("0-306-40615-2", "Apple Days", None, " 0", "  ", "u2"),
        ("0306406152", "Zebra Tales", "Ann Lee", "2010", "pub a", "u3"),
        ("080442957X", "   ", "X", "2000", "P", "u4"),
        ("bad", "Title", "A", "2000", "P", "u5"),
    ], "isbn string, book_title string, book_author string, year_of_publication string, "
       "publisher string, image_url string")
    result = cleaning.clean_catalogue(books)
    rows = result.clean.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.isbn, r.title, r.author, r.publisher, r.year, r.copies) == (
        "0306406152", "Apple Days", "unknown", "unknown", None, 3)
    assert sorted(q.reason for q in result.quarantine.collect()) == ["bad_isbn", "no_title"]


def test_isbn_check_sums_need_no_split_into_characters(spark):
    def key(text: str) -> str | None:
        if len(text) == 13:
            total = sum((1, 3)[i % 2] * int(c) for i, c in enumerate(text))
            if total % 10 or not text.startswith("978"):
                return None
            rest = -sum((10 - i) * int(c) for i, c in enumerate(text[3:12])) % 11
            return text[3:12] + "0123456789X"[rest]
        total = sum((10 - i) * (10 if c == "X" else int(c)) for i, c in enumerate(text))
        return None if total % 11 else text

    # Numbers made up for the test; about one in eleven is a valid ISBN.
    texts = [f"{n * 7_919_317 % 10**9:09d}{'0123456789X'[n % 11]}" for n in range(600)]
    texts += [f"978{n * 7_919_317 % 10**9:09d}{n % 10}" for n in range(600)]
    found = spark.createDataFrame([(t,) for t in texts], "isbn string").select("isbn", isbn_key("isbn").alias("k"))
    assert "split(" not in found._jdf.queryExecution().toString()
    assert {r.isbn: r.k for r in found.collect()} == {t: key(t) for t in texts}
