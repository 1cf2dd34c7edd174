"""Operators whose results a plain loop over the texts can state exactly."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm import (decontamination, jobs, near_duplicates, quality, repeats, shingles, token_counts, token_files,
                       tokens)
from folio.llm.storage import new_folder
from folio.sources.tables import read_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def texts_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def shingle_set(text, lower=True):
    words = WORD.findall(text.encode().lower() if lower else text.encode())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@given(st.lists(st.text("ab É\t\n\x0b\x85\xa0", max_size=60), max_size=6))
@settings(deadline=None, max_examples=60)
def test_shingle_sets_have_the_right_sizes_and_overlaps(texts):
    found = list(shingles.shingle_sets([t.encode() for t in texts]))
    wanted = [shingle_set(t) for t in texts]
    assert [len(s) for s in found] == [len(s) for s in wanted]
    for one, other, a, b in zip(found, found[1:], wanted, wanted[1:]):
        assert len(np.intersect1d(one, other)) == len(a & b)


def linked_components(texts):
    """Smallest id reachable over links of at least 75 % similarity."""
    sets = {i: shingle_set(t) for i, t in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, found in sorted(sets.items()):
        for j, both in Counter(j for s in found for j in holders[s]).items():
            if 100 * both >= 75 * (len(found) + len(sets[j]) - both):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
        for s in found:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_duplicates_equal_a_full_comparison(spark, small):
    docs = read_table(spark, small, "documents")
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == linked_components(texts_of(docs))


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    """Made-up near copies of one text, compared in blocks of three."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    base = [f"w{n}" for n in range(60)]
    rows = [(k, " ".join(base[:k * 2 % 50] + [f"new{k}"] + base[k * 2 % 50 + 1:])) for k in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == linked_components(rows)


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           near_duplicates.near_duplicate_groups(odd_docs).collect()}
    assert got[1] == (0, 1) and got[2] == (0, 2) and got[3] == (0, 3)
    assert got[4] == got[5] == (1, 4) and got[7][1] == 6 and got[13] == (1, 12)
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def without_repeats(texts):
    """Removed bytes of each text, window by window."""
    seen, result = set(), []
    for name, group in sorted(((i, [t for j, t in texts if j == i]) for i in {i for i, _ in texts})):
        new = set()
        for text in group:
            data = text.encode()
            gone = np.zeros(len(data), bool)
            for k in range(len(data) - 49):
                new.add(data[k:k + 50])
                if data[k:k + 50] in seen:
                    gone[k:k + 50] = True
            kept = bytes(np.frombuffer(data, np.uint8)[~gone])
            spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
            result.append((name, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
        seen |= new
    return sorted(result)


@pytest.mark.parametrize("chunk", [20_000, 1 << 30])
def test_repeats_equal_a_window_by_window_search(spark, small, odd_docs, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", chunk)
    for docs in (read_table(spark, small, "documents"), odd_docs.filter("doc_id != 7")):
        assert sorted(map(tuple, repeats.remove_repeats(docs).collect())) == without_repeats(texts_of(docs))


def test_repeats_without_documents_or_ids(spark, no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0
    passage = "A passage that is repeated and has rather more than fifty bytes."
    docs = spark.createDataFrame([(None, passage), (5, passage), (None, passage)], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in repeats.remove_repeats(docs).collect()) == [0, len(passage), len(passage)]


def test_leaks_equal_a_full_comparison(spark, small, odd_docs, no_docs):
    items = read_table(spark, small, "benchmark")
    item_rows = [(r["item_id"], shingle_set(r["text"] or "")) for r in items.collect()]
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    hidden = items.limit(3).select((F.col("item_id") + 10_000).alias("doc_id"),
                                   F.concat(F.repeat(F.lit("some other words "), 3000), "text").alias("text"))
    docs = docs.union(hidden)
    wanted = set()
    for doc, text in texts_of(docs):
        found = shingle_set(text)
        wanted |= {(doc, item, len(s), len(s & found)) for item, s in item_rows if s and 4 * len(s & found) >= 3 * len(s)}
    assert set(map(tuple, decontamination.find_items(docs, items).collect())) == wanted and len(wanted) >= 3
    leaking = {w[0] for w in wanted}
    assert {r[0] for r in decontamination.without_items(docs, items).collect()} == {d for d, _ in texts_of(docs)} - leaking
    odd_items = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    pairs = {(r[0], r[1]) for r in decontamination.find_items(odd_docs, odd_items).collect()}
    assert {(4, 5), (8, 9), (7, 6), (6, 7)} <= pairs and not any(1 in p or 2 in p or 3 in p for p in pairs)
    assert decontamination.find_items(no_docs, items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=40))
@settings(deadline=None, max_examples=300)
def test_pieces_encode_like_the_whole(tokenizer_path, text):
    tokenizer = tokens.piece_tokenizer(tokenizer_path)
    for value in (text, text.encode("ascii", "ignore").decode(), f"It's  {text}\n\n x"):
        ids = tokenizer.tokenizer.encode(value, add_special_tokens=False).ids
        assert tokenizer.packed_text(value) == tokenizer.pack(ids) and tokenizer.length(value) == len(ids)


def test_every_latin_character_splits_like_the_tokenizer(tokenizer_path):
    tokenizer = tokens.piece_tokenizer(tokenizer_path)
    for point in [*range(0x250), *range(0x2010, 0x2040), 0x20AC, 0x2122]:
        text = f"a{chr(point)}1 {chr(point)}{chr(point)}. {chr(point)} b"
        pieces = [text[a:b] for _, (a, b) in tokenizer.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        assert tokenizer.pieces(text) == pieces, hex(point)


def test_token_counts_and_files_equal_the_tokenizer(spark, small, odd_docs, no_docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for docs in (read_table(spark, small, "documents"), odd_docs.dropDuplicates(["doc_id"])):
        wanted, start = {}, 0
        for name, text in sorted(texts_of(docs)):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            wanted[name] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)
        counted = docs.select("doc_id", token_counts.token_counter(docs, tokenizer_path).alias("n")).collect()
        assert {r["doc_id"]: r["n"] for r in counted} == {i: w[1] - 1 for i, w in wanted.items()}
        files = token_files.write_tokens(docs, new_folder(spark, "tokens"), tokenizer_path, 2)
        got = {r[0]: tuple(r)[1:] for r in token_files.read_tokens(files).collect()}
        assert got == wanted
        one = token_files.TokenFile(files.orderBy("part").first()["path"])
        begin, end = one.span(len(one) - 1)
        assert (end - begin, zlib.crc32(one.ids(begin, end).astype("<u4"))) == wanted[one.name(len(one) - 1)][1:]
    assert token_files.read_tokens(token_files.write_tokens(no_docs, new_folder(spark, "tokens"), tokenizer_path, 2)).count() == 0
    assert no_docs.select(token_counts.token_counter(no_docs, tokenizer_path)).count() == 0


def base_counts(text):
    """The counts that don't depend on any rule for lines."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


@given(st.text("ab#|. é\t\n\x85", max_size=80))
@settings(deadline=None, max_examples=300)
def test_quality_counts(text):
    assert quality.measure(text)[:5] == base_counts(text)


def test_quality_verdicts(spark, odd_docs):
    numbers = iter(range(1000))
    good = "\n".join(" ".join(f"word{next(numbers)}" for _ in range(15)) + "." for _ in range(6))
    menu = "\n".join(f"Home{k} | News{k} | Sport{k} | About{k} | Contact{k}" for k in range(40))
    docs = spark.createDataFrame([(1, good), (2, menu), (3, good + "\nHome | News | Sport | About | Help | Contact")],
                                 "doc_id int, text string")
    rows = {r[0]: r[1] for r in docs.select("doc_id", quality.cleaned_text(F.col("text")).alias("q")).collect()}
    assert rows[1]["kept"] and rows[1]["text"] == good
    assert not rows[2]["kept"] and not rows[2]["base_failed"]
    assert rows[3]["kept"] and rows[3]["text"] == good
    odd = odd_docs.select("doc_id", quality.text_quality(F.col("text")).alias("q")).collect()
    assert all(r["q"]["base_failed"] for r in odd if r["doc_id"] < 6)


def test_sentences_with_words_of_notices_stay():
    """Made-up prose and notices."""
    prose = ["Bake the cookies for ten minutes and let them cool.", "Good design in small kitchens saves many steps.",
             "The catalog in the library lists nine older recipes.", "Her newsletter told the whole village about the cake.",
             "He had to sign in at the desk before he got the key.", "Chocolate cookies with walnuts and sea salt",
             "Store the cookies in a tin, away from light and damp."]
    text = "\n".join(prose)
    assert quality.measure(text, keep_text=True)[5:] == (0, False, True, text)
    notices = ["All rights reserved.", "Sign up for our newsletter", "Subscribe to our newsletter.", "Log in to leave a comment",
               "We use cookies on this site, as our privacy policy explains.", "© 2020 Example Press. All rights reserved.",
               "This work is licensed under the GNU General Public License, version 3."]
    assert all(map(quality.line_fails, notices))
    twice = "\n".join([text, prose[4]])
    assert quality.measure(twice, keep_text=True)[-1] == text


def test_jobs_return_one_row_for_each_document(spark, small):
    number = read_table(spark, small, "documents").count()
    for job in (jobs.document_quality, jobs.repeated_passages):
        assert job(spark, small).select("doc_id").distinct().count() == number
