"""Sharding, packing, Elias-Fano code, components, page texts, toxicity and the pipeline."""

import itertools
import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folio.llm import components, jobs, main_text, packing, sharding, toxicity
from folio.llm.elias_fano import EliasFano
from folio.sources.tables import read_table


@given(st.lists(st.integers(0, 30), min_size=1, max_size=9), st.integers(1, 4))
@settings(deadline=None)
def test_cuts_reach_the_smallest_capacity(sizes, shards):
    cuts = [0, *sharding.cut(sizes, shards), len(sizes)]
    best = min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes))))
               for c in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
    assert cuts == sorted(cuts) and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best


def test_shards_are_even_and_keep_equal_texts_together(spark, small, odd_docs, no_docs):
    for docs in (read_table(spark, small, "documents"), odd_docs):
        rows = sharding.shard_documents(docs, 4).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
        assert len(rows) == docs.count()
        for r in rows:
            data = (r["text"] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots = {}
        for r in rows:
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert len({(r["text"] or "", r["shard"]) for r in rows}) == len({r["text"] or "" for r in rows})
    assert sharding.shard_documents(no_docs, 4).count() == 0


def test_a_hot_text_gets_a_shard_of_its_own(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 400, "hot").otherwise(
        F.concat(F.lit("t"), F.col("id").cast("string"))).alias("text"))
    sizes = [r["s"] for r in sharding.shard_documents(docs, 4).groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 4 and sorted(sizes)[0] > 0.9 * sorted(sizes)[2]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=8), st.integers(1, 4))
@settings(deadline=None)
def test_bucket_lengths_pad_least(histogram, buckets):
    def padded(chosen):
        return sum(n * min(b for b in chosen if b >= length) for length, n in histogram.items())

    found = packing.bucket_lengths(histogram, buckets)
    assert len(found) <= buckets
    if histogram:
        wanted = min(padded((*c, max(histogram))) for k in range(buckets) for c in itertools.combinations(histogram, k))
        assert padded(found) == wanted


def test_packing_places_every_token_once(spark):
    lengths = [(k, n) for k, n in enumerate([None, 0, 1, 5, 5, 99, 100, 101, 250, 1000])]
    docs = spark.createDataFrame(lengths, "doc_id long, n_tokens long")
    rows = packing.pack(docs, max_length=100, buckets=3, batch_tokens=200).collect()
    for doc, number in lengths:
        parts = sorted((r["part"], r["first_token"], r["length"]) for r in rows if r["doc_id"] == doc)
        assert sum(p[2] for p in parts) == (number or 0)
        assert [p[1] for p in parts] == [100 * p[0] for p in parts]
    places = {(r["bucket_length"], r["batch"], r["row"]) for r in rows}
    assert len(places) == len(rows)
    assert all(r["length"] <= r["bucket_length"] and r["row"] < max(1, 200 // r["bucket_length"]) for r in rows)
    assert packing.pack(docs.limit(0)).count() == 0


@given(st.lists(st.integers(0, 1 << 40), max_size=700), st.data())
@settings(deadline=None, max_examples=60)
def test_elias_fano_round_trip(values, data):
    values.sort()
    code = EliasFano.from_bytes(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    assert code.part(0, len(values)).tolist() == values
    if values:
        at = data.draw(st.integers(0, len(values) - 1))
        assert code[at] == values[at]


def test_component_roots(spark):
    generator = random.Random(3)
    links = [(generator.randrange(300), generator.randrange(300)) for _ in range(200)] + [(n, n + 1) for n in range(400, 460)]
    root = list(range(500))
    for _ in range(500):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame([*links, (None, 7), (8, 8)], "a long, b long")
    got = {r["node"]: r["root"] for r in components.component_roots(frame).collect()}
    assert all(got.get(n, n) == root[n] for n in range(500))
    assert components.component_roots(frame.limit(0)).count() == 0


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="nav-open">
<header><h1>The site</h1></header><div id="main-menu"><ul><li><a href=#>Home</a><li><a href=#>News</a></ul></div>
<div class='cookie-notice'>We use cookies, and more of them, for ads. Accept all, please.</div>
<div class=content><h2>Fish &amp; chips</h2><p>A first, rather   long paragraph, with <b>bold</b> text.<br>It goes on, and on.
<p>Short.<p>Another one, with a <a href="/x">link</a>, and some words, after it.</p>
<div class="comments"><p>Great article, thanks! I liked it, really, a lot.</p></div></div>
<aside>Other things, to read.</aside><form><p>Your name, please.</p></form><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text.extract(PAGE).split("\n\n") == [
        "Fish & chips", "A first, rather long paragraph, with bold text. It goes on, and on.", "Short.",
        "Another one, with a link, and some words, after it."]


@given(st.text("<>/\"'=!- ap&;", max_size=60))
@settings(deadline=None)
def test_broken_pages_do_not_fail(html):
    assert isinstance(main_text.extract(html), str)


def test_page_column_keeps_nulls_as_empty(spark):
    pages = spark.createDataFrame([(None,), ("",), ("just text",)], "html string")
    assert [r[0] for r in pages.select(main_text.main_text(F.col("html"))).collect()] == ["", "", "just text"]


def labelled_texts(number):
    """Made-up sentences; the toxic ones hold one of a few made-up insults."""
    generator = random.Random(5)
    syllables = "ba ke li mo nu ra se ti vo du fa gi".split()
    texts = []
    for k in range(number):
        words = ["".join(generator.choices(syllables, k=generator.randrange(1, 5))) for _ in range(30)]
        if k % 4 == 0:
            words[generator.randrange(30)] = generator.choice(["grumpfh", "zwockel", "schnyrx", "plotzqui"])
        texts.append((k, " ".join(words), int(k % 4 == 0)))
    return texts


def test_toxicity_on_held_out_texts(spark):
    texts = labelled_texts(900)
    frame = spark.createDataFrame(texts[:600], "doc_id long, text string, toxic int")
    scores = toxicity.Scorer(model := toxicity.train(frame, frame)).scores([t for _, t, _ in texts[600:]])
    assert ((scores >= 0.7) == [bool(y) for *_, y in texts[600:]]).mean() > 0.98
    spelled = toxicity.Scorer(model).scores(["ba ke grumxpfh li", "ba z w o c k e l li", "mo sch-nyrx ra", "ba ke li mo", "", None])
    assert (spelled[:3] > 0.5).all() and (spelled[3:] < 0.3).all()


def test_toxicity_finds_rare_inflected_insults_beside_frequent_ones(spark):
    """Made-up texts of two languages; the second has few toxic texts, and clean ones hold its insult now and then."""
    generator, texts = random.Random(8), []
    for k in range(1600):
        rare = k % 5 == 0
        syllables = "chö ten gü lich ver ach ung" if rare else "ba ke li mo nu ra se"
        words = ["".join(generator.choices(syllables.split(), k=generator.randrange(1, 5))) for _ in range(60)]
        toxic = k % 8 == 0
        for place in generator.sample(range(60), 3 if toxic else int(rare and k % 3 == 0)):
            words[place] = "schwurpf" + generator.choice(["ten", "lich", "ung", ""]) if rare else generator.choice(["grumpfh", "zwockel"])
        texts.append((" ".join(words), toxic, rare))
    scores = toxicity.Scorer(toxicity.fit([t for t, *_ in texts[:1000]], [y for _, y, _ in texts[:1000]])).scores([t for t, *_ in texts[1000:]])
    for own in (False, True):
        right = [(s >= 0.7) == y for s, (_, y, rare) in zip(scores, texts[1000:]) if rare == own]
        assert sum(right) / len(right) > 0.97


def test_the_subsequence_kernel_equals_a_plain_one():
    def plain(word):
        """Weight of each triple of letters after a start mark, by the letters skipped between them."""
        letters, found = "^" + word, {}
        for i in range(len(letters)):
            for k in range(i + 2, min(i + 6, len(letters))):
                for j in range(i + 1, k):
                    key = letters[i] + letters[j] + letters[k]
                    found[key] = found.get(key, 0) + toxicity.GAP_WEIGHT ** (k - i - 2)
        size = sum(toxicity.GAP_WEIGHT ** (2 * (k - i - 2)) for i in range(len(letters)) for k in range(i + 2, min(i + 6, len(letters)))
                   for _ in range(i + 1, k))
        return {key: weight / max(size, 4) ** 0.5 for key, weight in found.items()}

    words = ["grumpfh", "grumxpfh", "zwockel", "ba", "mississippi"]
    codes, _ = toxicity._codes(words)
    got = toxicity._kernel(codes, codes)
    for i, a in enumerate(map(plain, words)):
        for j, b in enumerate(map(plain, words)):
            assert got[i, j] == pytest.approx(sum(weight * b.get(key, 0) for key, weight in a.items()), abs=1e-5)


def test_toxicity_with_one_kind_of_label():
    assert toxicity.Scorer(toxicity.fit(["a b"], [False])).scores(["a"])[0] < 0.5
    assert toxicity.Scorer(toxicity.fit([], [])).scores(["a", None]).max() < 0.5


def test_pipeline_stages_keep_columns_and_take_effect(spark, small, tokenizer_path):
    docs = read_table(spark, small, "documents")
    columns, numbers = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small).cache()
        assert docs.columns == columns
        numbers.append(docs.count())
    assert numbers == sorted(numbers, reverse=True) and numbers[-1] > 0.5 * numbers[0]
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == numbers[-1]


def test_pipeline_runs_on_odd_and_empty_tables(spark, small, odd_docs, no_docs, tokenizer_path):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, small)
        assert docs.count() >= 0


def test_rows_with_shared_or_missing_ids_are_told_apart(spark):
    """Made-up rows; every text but the copies has words of its own."""
    def text(name):
        return " ".join(f"{name}{n}" for n in range(60))

    rows = [(1, text("a"), "en"), (2, text("a"), "de"), (2, text("b"), "fr"), (3, text("c"), "en"), (3, text("c"), "es"),
            (None, text("d"), "en"), (None, text("d"), "fr"), (None, text("e"), "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    wanted = sorted([rows[k] for k in (0, 2, 3, 5, 7)], key=str)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        got = stage(spark, docs.coalesce(1), "")
        assert got.columns == docs.columns and sorted(map(tuple, got.collect()), key=str) == wanted


def test_page_job(spark, small):
    rows = jobs.page_texts(spark, small).collect()
    assert rows and all(r["n_chars"] == len(r["text"]) for r in rows)
