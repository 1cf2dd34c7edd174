"""Remove passages that already occur in an earlier document.

A byte goes if some 50-byte string over it also starts in a document with a
smaller id. These strings are matched by hashes, not sorted as suffixes and not
compared byte by byte, in passes in which whatever stands alone drops out. Two
different strings with one 64-bit hash would count as equal.

1. the first digit is the smallest hashed 32-byte string inside each 50-byte
   window. Neighbouring windows mostly share it, and equal windows always do,
   so one digit in about ten bytes stands for all suffixes;
2. runs of windows with a shared first digit are compared as wholes;
3. only windows of runs that nobody earlier has are compared one by one.

Each pass deals the digits over buckets by their leading bits. A bucket sorts
them and answers with one bit for each, so keys travel once and answers take
next to nothing. Documents are grouped into chunks of ascending ids, and a
digit is sent once per chunk, however often it occurs there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.shingles import mix

DEPTH = 50
DIGIT = 32
CHUNK_BYTES = 8 << 20
BATCH_BYTES = 1 << 20
BUCKET_BYTES = 8 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
ANSWERS = "chunk int, step int, bucket int, bits binary"


def strings_at(words: np.ndarray, at: np.ndarray | slice, length: int) -> np.ndarray:
    """Hashes of the ``length``-byte strings that start at the given places."""
    offsets = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    hashes = np.array([length], np.uint64)
    for offset in offsets:
        part = words[at.start + offset:at.stop + offset] if isinstance(at, slice) else words[at + offset]
        hashes = mix(hashes * _STEP + part)
    return hashes


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return np.minimum(values[:len(values) - width + span], values[width - span:]) if span < width else values


class Runs:
    """Runs of windows with one first digit, over all texts of a chunk."""

    def __init__(self, texts: list[bytes], ids: np.ndarray):
        self.data = b"".join([*texts, bytes(DEPTH)])
        self.words = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        # Rows with the same id aren't earlier than each other.
        rank = np.concatenate([[0], np.cumsum(ids[1:] != ids[:-1])]) if len(ids) else np.zeros(0, np.int64)
        found, first = [], 0
        while first < len(texts):
            last = max(first + 1, np.searchsorted(self.starts, self.starts[first] + BATCH_BYTES))
            found.append(self._of_texts(first, min(last, len(texts))))
            first = last
        self.digit, self.begin, self.length, doc = (
            np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
        self.digit, self.rank = self.digit.astype(np.uint64), rank[doc]

    def _of_texts(self, first: int, last: int) -> tuple[np.ndarray, ...]:
        low, high = self.starts[first], self.starts[last]
        docs = np.repeat(np.arange(first, last), np.diff(self.starts[first:last + 1]))
        digits = smallest_within(strings_at(self.words, slice(low, high + DEPTH - DIGIT), DIGIT), DEPTH - DIGIT + 1)
        whole = np.arange(low, high) + DEPTH <= self.starts[docs + 1]
        at, digits, docs = np.flatnonzero(whole), digits[whole], docs[whole]
        new = np.ones(len(at), bool)
        new[1:] = (digits[1:] != digits[:-1]) | (docs[1:] != docs[:-1])
        opened = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        new |= (np.arange(len(at)) - opened) % (DEPTH - DIGIT + 1) == 0
        edges = np.flatnonzero(new)
        return digits[edges], at[edges] + low, np.diff(np.append(edges, len(at))), docs[edges]

    def whole_runs(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of all bytes under the chosen runs."""
        begin, length = self.begin[chosen], self.length[chosen]
        ends = strings_at(self.words, begin + length - 1, DEPTH)
        return mix(strings_at(self.words, begin, DEPTH) * _STEP + ends + length.astype(np.uint64))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all windows of the chosen runs, and each one's run."""
        runs = np.repeat(np.flatnonzero(chosen), self.length[chosen])
        before = np.cumsum(self.length[chosen]) - self.length[chosen]
        return self.begin[runs] + np.arange(len(runs)) - np.repeat(before, self.length[chosen]), runs


def _earlier_here(keys: np.ndarray, inverse: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Whether a document before its own has the key, within the chunk."""
    lowest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(lowest, inverse, ranks)
    return lowest[inverse] < ranks


class Passes:
    """What a chunk asks in each pass, given the answers to the passes before."""

    def __init__(self, bucket_bits: int):
        self.bucket_bits = bucket_bits

    def _answers(self, bits: dict[int, bytes], step: int, keys: np.ndarray) -> np.ndarray:
        buckets = (keys >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        counts = np.bincount(buckets, minlength=1)
        parts = [np.unpackbits(np.frombuffer(bits[step, b], np.uint8), count=counts[b])
                 for b in np.flatnonzero(counts)]
        return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)

    def first_digits(self, runs: Runs) -> np.ndarray:
        """First digits cut to 32 bits behind the bucket; a chance match costs time, not truth."""
        return runs.digit >> np.uint64(32 - self.bucket_bits) << np.uint64(32 - self.bucket_bits)

    def asked(self, runs: Runs, bits: dict, step: int) -> np.ndarray:
        """Keys of one pass, sorted and distinct."""
        return self._follow(runs, bits, step)[0]

    def repeated(self, runs: Runs, bits: dict) -> tuple[np.ndarray, np.ndarray]:
        """Begin and number of windows of every run of repeated windows."""
        return self._follow(runs, bits, 4)

    def _follow(self, runs: Runs, bits: dict, step: int) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse = np.unique(self.first_digits(runs), return_inverse=True)
        if step == 1:
            return keys, inverse
        lowest, highest = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), -1)
        np.minimum.at(lowest, inverse, runs.rank)
        np.maximum.at(highest, inverse, runs.rank)
        shared = (self._answers(bits, 1, keys) | (lowest < highest))[inverse]

        keys, inverse = np.unique(runs.whole_runs(shared), return_inverse=True)
        if step == 2:
            return keys, inverse
        known = self._answers(bits, 2, keys)[inverse] | _earlier_here(keys, inverse, runs.rank[shared])
        covered, unsure = shared.copy(), shared.copy()
        covered[shared], unsure[shared] = known, ~known

        at, owner = runs.windows(unsure)
        keys, inverse = np.unique(strings_at(runs.words, at, DEPTH), return_inverse=True)
        if step == 3:
            return keys, inverse
        known = self._answers(bits, 3, keys)[inverse] | _earlier_here(keys, inverse, runs.rank[owner])
        return (np.concatenate([runs.begin[covered], at[known]]),
                np.concatenate([runs.length[covered], np.ones(known.sum(), np.int64)]))


def _chunk(frame: pd.DataFrame) -> tuple[Runs, list[bytes], pd.DataFrame]:
    frame = frame.sort_values("id", kind="stable", na_position="last")
    texts = [t.encode("utf-8", "surrogatepass") for t in frame["text"]]
    return Runs(texts, frame["id"].to_numpy()), texts, frame


def _bits(answers: pd.DataFrame) -> dict[tuple[int, int], bytes]:
    return {(s, b): bits for s, b, bits in zip(answers["step"], answers["bucket"], answers["bits"])}


def _questions(passes: Passes, step: int) -> Callable:
    """Distinct keys of a chunk, packed by bucket."""

    def ask(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(docs):
            return pd.DataFrame(columns=["bucket", "chunk", "keys"])
        keys = passes.asked(_chunk(docs)[0], _bits(answers), step)
        buckets = (keys >> np.uint64(64 - passes.bucket_bits)).astype(np.int64)
        if step == 1:
            keys = (keys >> np.uint64(32 - passes.bucket_bits)).astype(np.uint32)
        edges = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(keys) else np.zeros(0, int)
        return pd.DataFrame({"bucket": buckets[edges], "chunk": docs["chunk"].iloc[0],
                             "keys": [k.tobytes() for k in np.split(keys, edges[1:])] if len(keys) else []})

    return ask


def _replies(step: int) -> Callable:
    """One bit for each key of a bucket: whether another chunk (first pass) or an earlier one has it."""

    def reply(asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("chunk")
        lists = [np.frombuffer(k, "<u4" if step == 1 else "<u8") for k in asked["keys"]]
        keys = np.concatenate(lists)
        order = np.argsort(keys, kind="stable")
        again = np.append(False, keys[order][1:] == keys[order][:-1])
        if step == 1:
            again[:-1] |= again[1:]
        known = np.zeros(len(keys), bool)
        known[order] = again
        bounds = np.cumsum([len(k) for k in lists])[:-1]
        return pd.DataFrame({"chunk": asked["chunk"], "step": step, "bucket": asked["bucket"],
                             "bits": [np.packbits(b).tobytes() for b in np.split(known, bounds)]})

    return reply


def _removal(passes: Passes, keep_text: bool) -> Callable:
    def remove(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept_text"] * keep_text)]
        if not len(docs):
            return pd.DataFrame(columns=names)
        runs, texts, docs = _chunk(docs)
        begin, length = passes.repeated(runs, _bits(answers))
        change = np.zeros(len(runs.data) + 1, np.int32)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + length - 1 + DEPTH, -1)
        gone = np.cumsum(change) > 0
        rows = []
        for id_, text, start in zip(docs["id"], texts, runs.starts):
            cut = gone[start:start + len(text)]
            kept = np.frombuffer(text, np.uint8)[~cut].tobytes() if cut.any() else text
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + cut[:1].sum())
            rows.append((id_, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(),
                         *([kept.decode("utf-8", "ignore")] * keep_text)))
        return pd.DataFrame(rows, columns=names)

    return remove


def _chunk_of(id_: Column, bounds: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def chunk(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), len(bounds), np.searchsorted(bounds, ids.fillna(0), side="left")))

    return chunk(id_)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """What is left of every document without passages that an earlier one has.

    Gives the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256`` of the remaining bytes; with ``keep_text`` also
    ``kept_text``, in which a character that lost some of its bytes is left
    out. Ids must be whole numbers. Null texts are empty; texts under 50 bytes
    lose nothing. Rows with one id, or with none, aren't earlier than each
    other, and rows without an id come last. The driver holds one id bound for
    each ``CHUNK_BYTES`` of text. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = total // CHUNK_BYTES + 1
    bounds = rows.agg(F.percentile_approx("id", [k / chunks for k in range(1, chunks)], 100 * chunks)).first()[0] \
        if chunks > 1 else []
    passes = Passes(max(1, (total // BUCKET_BYTES).bit_length()))
    rows = rows.withColumn("chunk", _chunk_of(F.col("id"), np.unique(np.array(bounds or [], np.int64))))
    answers = docs.sparkSession.createDataFrame([], ANSWERS)
    for step in (1, 2, 3):
        asked = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
            _questions(passes, step), "bucket int, chunk int, keys binary")
        answers = answers.union(asked.groupBy("bucket").applyInPandas(_replies(step), ANSWERS))
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    found = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        _removal(passes, keep_text), schema + ", kept_text string" * keep_text)
    return found.withColumnRenamed("id", id_col)
