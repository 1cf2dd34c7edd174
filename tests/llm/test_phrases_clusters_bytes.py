"""Collocations, clusters and byte pairs against plain versions, on made-up rows."""

import hashlib
import os
import re
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import byte_pairs, clusters, phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, longest, least, top, covered):
    found, totals, scores = Counter(), Counter(), {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {key: a for key, a in found.items() if a >= least and len(key[1]) > 1}
    for (lang, words), a in often.items():
        around = [n for (other, longer), n in often.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if 100 * max(around, default=0) >= covered * a:
            continue
        parts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        scores.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, n + 1, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in scores.items()
                  for n, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top]))


@pytest.fixture(scope="module")
def lines():
    random = np.random.default_rng(5)
    words = np.array(["New", "york", "the", "of", "état", "a", "x\x00y", "☃", "city", "is"])
    texts = [" ".join(words[np.minimum(random.geometric(0.3, 40) - 1, 9)]) + random.choice([". ", "\t", "\n", " ? "]) for _ in range(60)]
    texts += ["New York City is a city. " * 12, "new york\tcity,new york", "...", "", None, "of " * 300]
    return [((None, "en", "fr")[n % 3], text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("longest, covered, trie_phrases", [(3, 50, 1 << 21), (4, 80, 40)])
def test_collocations_equal_a_plain_count(spark, lines, monkeypatch, longest, covered, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    docs = spark.createDataFrame([(*row, 1, "x") for row in lines], "lang string, text string, n int, words string")
    found = phrases.collocations(docs, longest, 5, 30, covered)
    assert sorted(map(tuple, found.collect())) == plain_collocations(lines, longest, 5, 30, covered)


def test_no_frequent_phrase_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_trie_finds_its_phrases_only():
    random = np.random.default_rng(1)
    rows = np.unique(random.integers(1, 300, (4000, 3)) * (np.arange(3) < random.integers(2, 4, (4000, 1))), axis=0)
    base, check, last = phrases.build_trie(rows, 5)
    assert len(set(last)) == len(rows)
    text = random.integers(0, 300, 200_000)
    text[-1] = 0
    counts = sum(np.bincount(state, minlength=len(base)) for state in phrases._walk(text, 5, base, check, 3))
    wanted = Counter(zip(text, text[1:])) + Counter(zip(text, text[1:], text[2:]))
    assert counts[last].tolist() == [wanted[tuple(row[row > 0])] for row in rows]
    assert counts.sum() == counts[last].sum() + sum(counts[s] for s in set(np.flatnonzero(counts)) - set(last))


def plain_clusters(rows, k, rounds):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 3 and all(x is not None and np.isfinite(x) for x in v)]
    values = np.floor(np.array([v for _, v in kept]) * 256).astype(int)
    start = sorted(range(len(kept)), key=lambda n: (kept[n][0] is None, hashlib.sha256(f"2:{kept[n][0]}".encode()).hexdigest(),
                                                    values[n].tolist()))[:k]
    centroids = values[start]
    for step in range(rounds + 1):
        distances = ((values[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([values[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any()
                                  else centroids[c] for c in range(len(centroids))])
    return sorted(((i, int(c), int(d)) for (i, _), c, d in zip(kept, nearest, distances.min(axis=1))), key=str), centroids


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_clusters_equal_a_plain_search(spark, scale):
    random = np.random.default_rng(3)
    rows = [(n, [float(x) * scale for x in random.normal(random.integers(0, 5), 0.3, 3)]) for n in range(700)]
    rows += [(1000 + n, [scale, scale, scale]) for n in range(300)] + [(5, [0.0, 0.0, 0.0]), (None, [1.0, 2.0, 3.0])]
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 2.0]), (2003, [float("nan"), 0.0, 0.0]), (2004, [float("inf")] * 3), (2005, [1.0] * 4)]
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, cluster int, id int")
    found = clusters.cluster(vectors, 12, 4, dimensions=3)
    members, centroids = plain_clusters(rows, 12, 4)
    assert sorted(map(tuple, found.members.collect()), key=str) == members
    assert found.centroids.tolist() == centroids.tolist()
    assert clusters.cluster(vectors.limit(0), 12, 4, dimensions=3).members.count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 4), axis=-1).reshape(-1, 4)
    path = cells[np.lexsort(clusters.hilbert_keys(cells, 2).T[::-1])]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_leave_out_far_centroids_only():
    random = np.random.default_rng(4)
    centroids, vectors = random.integers(-50, 50, (60, 3)), random.integers(0, 9, (200, 3))
    possible = clusters.possible_centroids(vectors.min(axis=0), vectors.max(axis=0), centroids)
    assert set(((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(possible)
    assert len(possible) < 60


@pytest.fixture(scope="module")
def ranks_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_byte_pairs_equal_tiktoken_and_decode(spark, odd_docs, ranks_path):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks_path), special_tokens={})
    docs = odd_docs.withColumn("ids", byte_pairs.encode(F.col("text"), ranks_path))
    for row in docs.withColumn("back", byte_pairs.decode(F.col("ids"), ranks_path)).collect():
        assert array("I", bytes(row["ids"])).tolist() == plain.encode_ordinary(row["text"] or "")
        assert row["back"] == (row["text"] or "")


def test_the_transducer_equals_plain_merging(ranks_path, monkeypatch):
    """Random pieces over few letters, which join in many ways; the memory for steps runs out on the way."""
    monkeypatch.setattr(byte_pairs, "KNOWN_STEPS", 5000)
    ranks = byte_pairs.read_ranks(ranks_path)
    transducer, random = byte_pairs.Transducer(ranks), np.random.default_rng(2)
    for letters in (b"aet ", b"an", "éèêà".encode(), bytes(range(256))):
        for _ in range(400):
            piece = bytes(random.choice(np.frombuffer(letters, np.uint8), random.integers(1, 40)))
            assert transducer.encode(piece) == [ranks[part] for part in byte_pairs.merge(piece, ranks)]


def test_decoding_holds_back_open_characters(ranks_path):
    decoder = byte_pairs.byte_pairs(ranks_path)
    ids = decoder.encode("☃ née 数字")
    parts = list(decoder.decode(ids[at:at + 4] for at in range(0, len(ids), 4)))
    assert "".join(parts) == "☃ née 数字" and "�" not in "".join(parts)


def test_decoding_needs_no_transducer(ranks_path, monkeypatch):
    ids = byte_pairs.BytePairs(ranks_path).encode("plain text")
    monkeypatch.delattr(byte_pairs, "Transducer")
    assert "".join(byte_pairs.BytePairs(ranks_path).decode([ids])) == "plain text"
