import pytest
from pyspark.sql import functions as F

from folio.functions.numeric import md5_bucket
from folio.operators import features


def test_tfidf_weights(spark):
    # Made-up titles with known TF-IDF weights.
    books = spark.createDataFrame([("a", "Red Ring"), ("b", "red bolt"), ("c", "Red ring ring"), ("d", "")],
                                  "isbn string, title string")
    toks = features.normalize_titles(books)
    vocab = features.vocabulary(toks)
    idf = {r.term: r.idf for r in vocab.collect()}
    assert idf["red"] == pytest.approx(1.2231, abs=1e-4) and idf["ring"] == pytest.approx(1.5108, abs=1e-4)
    assert idf["bolt"] == pytest.approx(1.9163, abs=1e-4)
    w = {(r.isbn, r.term): r.weight for r in features.tfidf_long(toks, vocab).collect()}
    assert w[("a", "red")] == pytest.approx(0.6292, abs=1e-4) and w[("a", "ring")] == pytest.approx(0.7772, abs=1e-4)
    assert w[("b", "bolt")] == pytest.approx(0.8429, abs=1e-4)
    assert w[("c", "ring")] == pytest.approx(0.9269, abs=1e-4)
    assert not any(k[0] == "d" for k in w)
    vocab_rows = vocab.orderBy("rank").collect()
    terms = features.padded_terms([r.term for r in vocab_rows])
    vecs = {r.isbn: r.title_vec for r in features.title_vectors(
        toks, terms, [r.idf for r in vocab_rows] + [0.0] * (1000 - len(vocab_rows))).collect()}
    assert vecs["a"].size == 1000 and vecs["d"].numNonzeros() == 0
    assert vecs["c"][terms.index("ring")] == pytest.approx(w[("c", "ring")], abs=1e-12)


def test_title_tokens_keep_letters_and_drop_stop_words(spark):
    df = spark.createDataFrame([("x", "The Café of &amp; Дом  in A Box!")], "isbn string, title string")
    r = features.normalize_titles(df).first()
    assert r.tokens == ["café", "amp", "дом", "box"] and r.norm_title == "café amp дом box"


def test_dense_index_is_binary_ordered(spark):
    values = ["b", "a", "Z", "é", "a", "ab", None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    got = {r.v: r["index"] for r in features.dense_index(df, "v").collect()}
    expect = sorted({v for v in values if v is not None}, key=lambda s: s.encode("utf-8"))
    assert got == {v: i for i, v in enumerate(expect)}


def test_split_depends_only_on_key(spark):
    df = spark.createDataFrame([(u, f"{u:010d}") for u in range(500)], "user_id long, isbn string")
    a = {(r.user_id, r.b) for r in df.select("user_id", md5_bucket("user_id", "isbn").alias("b")).collect()}
    b = {(r.user_id, r.b) for r in df.repartition(7).select("user_id", md5_bucket("user_id", "isbn").alias("b")).collect()}
    assert a == b and all(0 <= x < 100 for _, x in a)
    import hashlib
    for u, bucket in list(a)[:20]:
        h = int(hashlib.md5(f"42:{u}:{u:010d}".encode()).hexdigest()[:8], 16) % 100
        assert bucket == h
    share = sum(1 for _, x in a if x < 20) / len(a)
    assert 0.1 < share < 0.3
    assert df.select(F.count("*")).first()[0] == 500


def test_scaling_uses_training_statistics_and_survives_a_constant(spark):
    train = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = features.scale_stats(train, ["a", "b"])
    row = spark.createDataFrame([(4.0, 5.0)], "a double, b double").select(
        *[features.zscore(F.col(c), *stats[c]).alias(c) for c in ("a", "b")]).first()
    assert tuple(row) == (pytest.approx(2.0), 0.0)


def test_unseen_category_gets_the_slot_behind_the_last(spark):
    index = features.dense_index(spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "g string"), "g")
    rows = features.encode(spark.createDataFrame([("a",), ("b",), ("new",), (None,)], "g string"), "g", index, 2, "i")
    assert {(r["g"], r["i"]) for r in rows.collect()} == {("a", 0), ("b", 1), ("new", 2), (None, 2)}
