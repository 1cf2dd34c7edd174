"""Collocations: phrases whose words occur together more often than apart.

Texts become blocks of numbers, each pointing into the block's own list of
words. Counting then goes by length of phrase, with candidates that are safe:

* A phrase can't be more frequent than its words, nor than all phrases whose
  words share its short codes. Sums over these codes leave few candidates, and
  lose none that is frequent enough.
* The candidates go into double-array tries of bounded size. Each trie is
  broadcast, all positions of a block walk through it at once, one word after
  another, and the states where phrases end are counted. That count is exact.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.storage import staged
from folio.operators.groups import with_group_stats

BLOCK_WORDS = 1 << 17
#: Texts, and blocks of them, that a task holds at once.
BATCH_TEXTS, BATCH_BLOCKS = 512, 2
#: Phrases of one trie, which bounds what is broadcast.
TRIE_PHRASES = 1 << 19
#: Bits, in parts, that tell which phrases may be frequent; a prime number of them is in use.
FILTER_BITS, FILTER_PRIME, FILTER_PART = 1 << 26, 67_108_859, 1 << 20
NO_LANGUAGE = "und"

_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
_WORD_OR_BREAK = re.compile(rb"[^ \n]+|\n")


class _Block(dict):
    """Texts of one language as numbers of words, given out as words first come up; 0 is a break."""

    def __init__(self) -> None:
        super().__init__({b"\n": 0})
        self.texts, self.size = [], 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def add(self, text: str) -> None:
        found = _WORD_OR_BREAK.findall(text.encode().lower().translate(_BREAKS) + b"\n")
        self.texts.append(np.fromiter(map(self.__getitem__, found), np.int32, len(found)))
        self.size += len(found)

    def row(self, lang: str) -> pd.DataFrame:
        places = np.concatenate(self.texts)
        start = zlib.crc32(lang.encode() + b"\0")
        codes = np.array([0, *(zlib.crc32(word, start) for word in self if word != b"\n")], np.uint32)
        return pd.DataFrame({"lang": [lang], "places": [places.tobytes()], "codes": [codes.tobytes()],
                             "words": [[word.decode() for word in self]],
                             "counts": [np.bincount(places, minlength=len(self))]})


def word_blocks(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Blocks of texts in one language: distinct words, their codes and counts, and the texts as numbers of words.

    A-Z become lower case. The first word stands for the end of a piece of
    text, which no phrase crosses. Null texts have no words.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[str, _Block] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                block = blocks.setdefault(lang, _Block())
                block.add(text)
                if block.size > BLOCK_WORDS:
                    yield blocks.pop(lang).row(lang)
        for lang, block in blocks.items():
            yield block.row(lang)

    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    return staged(texts.filter("text is not null").mapInPandas(
        read, "lang string, places binary, codes binary, words array<string>, counts array<long>"), "word-blocks", BATCH_TEXTS)


# -------------------------------------------------------------- candidates

def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Scalar]]:
    """Rows of Arrow batches one by one, so that only one block is unpacked at a time."""
    for batch in batches:
        for n in range(batch.num_rows):
            yield [column[n] for column in batch.columns]


def _keys(codes: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of up to four words in two numbers."""
    parts = [codes[at + k] if k < length else np.uint64(0) for k in range(4)]
    head, tail = (np.broadcast_to(a << np.uint64(32) | b, at.shape).astype(np.int64) for a, b in (parts[:2], parts[2:]))
    return head, tail


def _filter(phrases: DataFrame) -> np.ndarray:
    """Bits of a fixed number in which each phrase of ``phrases`` has one set."""
    place = F.pmod(F.pmod("head", F.lit(FILTER_PRIME)) * 31 + F.pmod("tail", F.lit(FILTER_PRIME)), F.lit(FILTER_PRIME))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(FILTER_PART, np.uint8)
        bits[frame["place"] % FILTER_PART] = 1
        return pd.DataFrame({"part": frame["part"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    parts = (phrases.select(place.alias("place")).withColumn("part", F.expr(f"int(place div {FILTER_PART})"))
             .groupBy("part").applyInPandas(pack, "part int, bits binary"))
    result = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for row in parts.collect():  # 8 MB at most
        result[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return result.ravel()


def _passes(bits: np.ndarray, codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    head, tail = _keys(codes, at, length)
    place = (head % FILTER_PRIME * 31 + tail % FILTER_PRIME) % FILTER_PRIME
    return bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


def _bounded(blocks: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """Codes of phrases that may occur ``least`` times, as their parts in ``shorter`` do."""
    filter_bits = blocks.sparkSession.sparkContext.broadcast(_filter(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, codes in _each(batches):
            codes = np.frombuffer(codes.as_buffer(), np.uint32).astype(np.uint64)[np.frombuffer(places.as_buffer(), np.int32)]
            ends = np.flatnonzero(codes == 0)
            # Words from each position to the end of its piece.
            left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(codes))
            at = np.flatnonzero(left >= length)
            for shift in (0, 1):
                at = at[_passes(filter_bits.value, codes, at + shift, length - 1)]
            head, tail = _keys(codes, at, length)
            order = np.lexsort((tail, head)) if length > 2 else np.argsort(head)
            head, tail = head[order], tail[order]
            first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])) if len(at) else [])
            yield pa.RecordBatch.from_pydict({"head": head[first], "tail": tail[first], "n": np.diff(first, append=len(at))})

    counted = blocks.select("places", "codes").mapInArrow(count, "head long, tail long, n long")
    return staged(counted.groupBy("head", "tail").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).drop("n"),
                  "bounds", BATCH_BLOCKS)


def _spelled(phrases: DataFrame, length: int, vocabulary: DataFrame) -> DataFrame:
    """Every phrase of frequent words that has one of the codes."""
    named = vocabulary.groupBy("code").agg(F.collect_list(F.struct("lang", "word", "number")).alias("named"), F.sum("n").alias("n"))
    found = phrases.withColumns({"lang": F.lit(None).cast("string"), "words": F.array().cast("array<string>"),
                                 "numbers": F.array().cast("array<long>")})
    for k in range(length):
        half = F.col("head" if k < 2 else "tail")
        code = F.shiftrightunsigned(half, 32) if k % 2 == 0 else half.bitwiseAND(F.lit((1 << 32) - 1))
        found = (with_group_stats(found.withColumn("code", code), named, ["code"], ["named"])
                 .withColumn("named", F.explode("named")).filter("lang is null or lang = named.lang")
                 .select("head", "tail", F.col("named.lang").alias("lang"),
                         F.concat("words", F.array("named.word")).alias("words"),
                         F.concat("numbers", F.array("named.number")).alias("numbers")))
    return found.select("lang", "words", "numbers")


# -------------------------------------------------------------------- tries

def build_trie(phrases: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Double array of phrases, each a row of numbers from 1 on with zeros behind.

    A word makes two steps of ``bits`` bits each. From state s, step d leads to
    ``base[s] + d`` if ``check`` names s there. Also gives each phrase's last state.
    """
    width, lengths = 1 << bits, (phrases > 0).sum(axis=1)
    node, last, nodes = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int64), 1
    parents, steps = [], []
    for k in range(phrases.shape[1]):
        rows = np.flatnonzero(lengths > k)
        for step in (phrases[rows, k] >> bits, phrases[rows, k] & width - 1):
            edges, which = np.unique(node[rows] * width + step, return_inverse=True)
            parents.append(edges // width)
            steps.append(edges % width)
            node[rows] = nodes + which
            nodes += len(edges)
        last[rows] = node[rows]
    parents, steps = np.concatenate(parents), np.concatenate(steps)
    # Edges are in the order of the nodes they lead to, and those of one node lie together.
    starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
    sizes = np.diff(starts, append=len(parents))
    base, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    used, end = np.zeros(2 * len(parents) + 4 * width, bool), 2 * width
    random = np.random.default_rng(len(parents))
    # Nodes with many steps first, each at a free place or else behind all others.
    for n in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")]:
        own = steps[starts[n]:starts[n] + sizes[n]]
        tried = random.integers(width, end - width + 1, 24)
        free = ~used[tried[:, None] + own].any(axis=1)
        place = int(tried[free.argmax()])
        if not free.any():
            place, end = end, end + width
            if end + width > len(used):
                used = np.append(used, np.zeros(len(used), bool))
        used[place + own] = True
        base[parents[starts[n]]] = place
    # A single step fits any gap.
    single = starts[sizes == 1]
    gaps = width + np.flatnonzero(~np.append(used[width:], np.zeros(len(single), bool)))[:len(single)]
    base[parents[single]] = gaps - steps[single]
    slot[1:] = base[parents] + steps
    size = int(slot.max()) + width + 1
    bases, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
    bases[slot] = base
    check[slot[1:]] = slot[parents]
    return bases, check, slot[last]


def _tries(candidates: DataFrame, shards: int) -> DataFrame:
    """A trie for each share of the candidates, with the numbers of its words and phrases."""

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["numbers"].map(len).to_numpy()
        phrases = np.zeros((len(frame), lengths.max()), np.int64)
        phrases[np.arange(phrases.shape[1]) < lengths[:, None]] = np.concatenate(frame["numbers"].to_list()) + 1
        words, local = np.unique(np.append(0, phrases), return_inverse=True)
        bits = (len(words).bit_length() + 1) // 2
        base, check, last = build_trie(local[1:].reshape(phrases.shape), bits)
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "bits": [bits], "words": [words[1:] - 1], "base": [base.tobytes()],
                             "check": [check.tobytes()], "last": [last.tobytes()], "phrases": [frame["phrase"].to_numpy().tobytes()]})

    dealt = candidates.select("phrase", "numbers", F.pmod(F.xxhash64("phrase"), F.lit(shards)).cast("int").alias("shard"))
    return staged(dealt.groupBy("shard").applyInPandas(
        build, "shard int, bits int, words array<long>, base binary, check binary, last binary, phrases binary"), "tries")


def _walk(symbols: np.ndarray, bits: int, base: np.ndarray, check: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """States that all positions reach after two words, then after three, and so on."""
    at = np.flatnonzero(symbols)
    state = np.zeros(len(at), np.int64)
    for k in range(longest):
        for shift, mask in ((bits, -1), (0, (1 << bits) - 1)):
            # Text ends in a break, whose symbol 0 no phrase has.
            symbol = symbols[np.minimum(at + k, len(symbols) - 1)]
            reached = base[state] + (symbol >> shift & mask)
            good = (check[reached] == state) & (symbol > 0)
            at, state = at[good], reached[good].astype(np.int64)
        if k:
            yield state


def _exact_counts(blocks: DataFrame, candidates: DataFrame, vocabulary: DataFrame, longest: int) -> DataFrame:
    """Number of occurrences of every candidate, by one pass over the blocks for each trie."""
    shards = candidates.count() // TRIE_PHRASES + 1
    tries, counted = _tries(candidates, shards), None
    for shard in range(shards):
        trie = tries.filter(F.col("shard") == shard).first()
        if trie is None:
            continue
        own = tries.filter(F.col("shard") == shard).select(F.posexplode("words").alias("symbol", "number"))
        symbols: dict[str, dict[str, int]] = {}
        for row in own.join(vocabulary, "number").select("lang", "word", "symbol").toLocalIterator():
            symbols.setdefault(row["lang"], {})[row["word"]] = row["symbol"] + 1
        sent = blocks.sparkSession.sparkContext.broadcast((
            trie["bits"], np.frombuffer(trie["base"], np.int32), np.frombuffer(trie["check"], np.int32),
            np.frombuffer(trie["last"], np.int64), np.frombuffer(trie["phrases"], np.int64), symbols))

        def count(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            bits, base, check, last, phrases, symbols = sent.value
            counts = np.zeros(len(base), np.int64)
            for lang, places, words in _each(batches):
                known = symbols.get(lang.as_py(), {})
                symbol = np.array([known.get(word, 0) for word in words.as_py()], np.int64)[np.frombuffer(places.as_buffer(), np.int32)]
                for state in _walk(symbol, bits, base, check, longest):
                    found, times = np.unique(state, return_counts=True)
                    counts[found] += times
            found = counts[last]
            yield pa.RecordBatch.from_pydict({"phrase": phrases[found > 0], "n": found[found > 0]})

        part = staged(blocks.select("lang", "places", "words").mapInArrow(count, "phrase long, n long")
                      .groupBy("phrase").agg(F.sum("n").alias("n")), "phrase-counts", BATCH_BLOCKS)
        sent.destroy()
        counted = part if counted is None else counted.union(part)
    return counted


def frequent_phrases(docs: DataFrame, longest: int, least: int, text_col: str = "text",
                     lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words (4 at most) with at least ``least`` occurrences, and each language's words.

    Gives ``lang``, ``words`` and ``n``, and ``lang`` and the number ``n`` of all its words.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have 2 to 4 words")
    blocks = word_blocks(docs, text_col, lang_col)
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b) - F.col("counts")[0]).alias("n"))
    code = F.crc32(F.concat("lang", F.lit("\0"), "word").cast("binary"))
    vocabulary = staged(blocks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
                        .select("lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n")).filter("word != '\n'")
                        .groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
                        .withColumns({"code": code, "number": F.monotonically_increasing_id()}), "vocabulary")
    bounded = vocabulary.select(F.shiftleft("code", 32).alias("head"), F.lit(0).cast("long").alias("tail"))
    spelled = None
    for length in range(2, longest + 1):
        bounded = _bounded(blocks, bounded, length, least)
        part = _spelled(bounded, length, vocabulary)
        spelled = part if spelled is None else spelled.union(part)
    candidates = staged(spelled.withColumn("phrase", F.monotonically_increasing_id()), "candidates")
    words = vocabulary.select("lang", F.array("word").alias("words"), "n")
    counts = _exact_counts(blocks, candidates, vocabulary, longest)
    if counts is None:
        return words, totals
    phrases = candidates.join(counts.filter(F.col("n") >= least), "phrase").select("lang", "words", "n")
    return staged(words.union(phrases), "phrases"), totals


# ------------------------------------------------------------------ scores

def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    A phrase with ``a`` occurrences is cut in two where ``a * a / (l * r)`` is
    lowest, with ``l`` and ``r`` occurrences of the parts; that, in millionths
    and rounded down, is its score. Phrases of which ``covered`` percent lie in
    one longer phrase are left out. Ties go to the more frequent phrase, then to
    the first in byte order. Texts without a language have ``und``.
    """
    counts, totals = frequent_phrases(docs, longest, least, text_col, lang_col)
    size, words = F.size("words"), F.col("words")
    phrases = counts.filter(size > 1).withColumnRenamed("n", "a")
    parts = counts.select("lang", F.col("words").alias("part"), "n")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = with_group_stats(cuts.withColumn("part", F.slice(words, F.lit(1), F.col("k"))),
                            parts.withColumn("l", F.col("n")), ["lang", "part"], ["l"])
    cuts = with_group_stats(cuts.withColumn("part", F.slice(words, F.col("k") + 1, size - F.col("k"))),
                            parts.withColumn("r", F.col("n")), ["lang", "part"], ["r"])
    score = F.expr("(cast(a as decimal(18,0)) * cast(a as decimal(18,0)) * 1000000BD) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "words", "a", "cut.score", "cut.l", "cut.r"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice(words, start, length))))
    longer = (phrases.filter(size > 2).select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("most")))
    kept = scored.join(longer, ["lang", "words"], "left").filter(
        F.col("most").isNull() | (100 * F.col("most") < covered * F.col("a"))).withColumn("phrase", F.array_join("words", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
