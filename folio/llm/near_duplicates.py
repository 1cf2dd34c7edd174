"""Groups of near-duplicate texts, found by HyperMinHash and confirmed exactly.

Texts are compared as sets of hashed five-word shingles, and equal sets are
one node from the start. A sketch holds, for each of 160 buckets, the leading
zeros and ten mantissa bits of the bucket's smallest hash. Sets that agree on
a band of four registers are candidates; the estimated similarity, corrected
for accidental register matches, sorts out hopeless pairs, and the rest are
confirmed on the full sets.

Not all pairs of a bucket are confirmed. First every set is paired with its
most similar earlier neighbour in each bucket, which joins most of a group
with as many pairs as sets. Then the buckets that still hold several groups try
all promising pairs between these, and report the links that join them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.components import component_roots
from folio.llm.shingles import batches, shingle_sets
from folio.llm.storage import staged

SIMILAR_PERCENT = 75
REGISTERS, BAND = 160, 4
MANTISSA_BITS = 10
SLACK = 0.15
BLOCK = 2000
HASH_SEED = 20_071


def registers(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of one set: leading zeros, then mantissa bits."""
    smallest = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    for part in range(0, len(low), 4096):
        values = factors[:, None] * low[None, part:part + 4096] + shifts[:, None]
        values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        values ^= values >> np.uint32(13)
        np.minimum(smallest, values.min(axis=1), out=smallest)
    exact = smallest.astype(np.float64) + 1
    exponent = np.floor(np.log2(exact)).astype(np.int64)
    mantissa = ((exact / np.exp2(exponent) - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return (((32 - exponent) << MANTISSA_BITS) + mantissa).astype("<u2")


def _digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def sketch(text: Column) -> Column:
    """Struct of set size, set digest and registers of a text."""

    @F.pandas_udf("n_shingles long, set_id binary, registers binary")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        random = np.random.default_rng(HASH_SEED)
        factors = random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        shifts = random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
        rows = [(len(s), _digest(s.tobytes()),
                 registers(s, factors, shifts).tobytes() if len(s) else b"")
                for batch in batches(texts) for s in shingle_sets(batch)]
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers"])

    return sketches(text)


def estimated_similarity(one: np.ndarray, other: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one set to others, from their registers.

    Registers of unrelated sets of n and m shingles match by accident with a
    probability of about 0.7213 nm / (n + m)^2 / 2^mantissa bits.
    """
    accidental = 0.7213 * size * sizes / (size + sizes) ** 2 / (1 << MANTISSA_BITS)
    return ((one == other).mean(axis=1) - accidental) / (1 - accidental)


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames, sorted by ``keys``, cut so that no group is split, and the groups' bounds."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if len(frame):
            values = frame[keys].to_numpy()
            starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]).any(axis=1)))
            yield frame.iloc[:starts[-1]], starts
            rest = frame.iloc[starts[-1]:]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _buckets(frame: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every set with the range of earlier sets of its bucket, and their similarity if it is promising, else 0.

    In a group made of two blocks of a large bucket, the earlier sets are those
    of the other block.
    """
    sizes, parts = frame["n_shingles"].to_numpy(np.float64), frame["part"].to_numpy()
    marks = np.frombuffer(b"".join(frame["registers"]), "<u2").reshape(len(frame), REGISTERS)
    for start, stop in zip(bounds[:-1], bounds[1:]):
        inside = parts[start] == parts[stop - 1]
        first_block = stop if inside else start + np.searchsorted(parts[start:stop], parts[stop - 1])
        for i in range(start + 1 if inside else first_block, stop):
            end = min(i, first_block)
            near = estimated_similarity(marks[i], marks[start:end], sizes[i], sizes[start:end])
            near[near * 100 < SIMILAR_PERCENT - 100 * SLACK] = 0
            yield i, np.arange(start, end), near


def _best_pairs(frame: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Each set with its most similar earlier neighbour in every bucket."""
    ids = frame["set_id"].to_numpy()
    for i, others, near in _buckets(frame, bounds):
        best = near.argmax()
        if near[best]:
            yield min(ids[i], ids[others[best]]), max(ids[i], ids[others[best]])


def _missing_links(frame: pd.DataFrame, bounds: np.ndarray) -> Iterator[tuple[bytes, bytes]]:
    """Confirmed links that join sets whose roots differ, until none is left in a bucket.

    All promising pairs between different roots are tried, but only those that
    are linked leave the task, and two roots are linked once.
    """
    ids, roots, shingles = (frame[c].to_numpy() for c in ("set_id", "root", "shingles"))
    _, roots = np.unique(roots, return_inverse=True)
    for i, others, near in _buckets(frame, bounds):
        open_ = np.flatnonzero((near > 0) & (roots[others] != roots[i]))
        for j in others[open_[np.argsort(-near[open_])]]:
            if roots[j] != roots[i] and _similar(shingles[i], shingles[j]):
                roots[roots == roots[j]] = roots[i]
                yield min(ids[i], ids[j]), max(ids[i], ids[j])


def _pairs(members: DataFrame, search: Callable) -> DataFrame:
    """Distinct pairs that ``search`` finds in the buckets.

    A bucket of more than ``BLOCK`` sets is cut into blocks, and each pair of
    blocks is a group of its own, so no task holds a whole large bucket.
    """
    cells = (members.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
             .withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .drop("n", "blocks", "other"))
    keys = ["bucket", "low", "high"]

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in _whole_groups(frames, keys):
            found = set(search(frame, bounds)) if len(frame) > 1 else ()
            if found:
                yield pd.DataFrame(list(found), columns=["a", "b"])

    return (cells.repartition(*keys).sortWithinPartitions(*keys, "part", "set_id")
            .mapInPandas(pairs, "a binary, b binary").distinct())


def _similar(one: bytes, other: bytes) -> bool:
    """Whether two full sets are similar enough."""
    one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    both = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * both >= SIMILAR_PERCENT * (len(one) + len(other) - both)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similar(*pair) for pair in zip(left, right)], dtype=bool)

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").filter(similar("left", "right")).select("a", "b")


def _full_sets(texts: DataFrame) -> DataFrame:
    """One row of sorted shingle hashes for each wanted ``set_id``.

    Rows whose id is repeated with another text don't have the wanted set and
    are left out.
    """

    @F.pandas_udf("digest binary, shingles binary")
    def full(column: pd.Series) -> pd.DataFrame:
        found = [s.tobytes() for batch in batches(column) for s in shingle_sets(batch)]
        return pd.DataFrame({"digest": [_digest(s) for s in found], "shingles": found})

    full = full.asNondeterministic()  # else the filter below repeats the work
    return (texts.select("set_id", full("text").alias("full")).filter("full.digest = set_id")
            .select("set_id", "full.shingles").dropDuplicates(["set_id"]))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Set size and component of every document.

    Two documents are linked if their shingle sets have a Jaccard similarity
    of at least 0.75; ``component_id`` is the smallest id reachable over links.
    Documents without words, null texts included, are linked with nothing, and
    those with fewer than five words have one shingle. Rows keep their number
    and null ids stay null; a group's component id ignores them if it has
    others. Other columns of ``docs`` are ignored.
    """
    rows = staged(docs.select(F.col(id_col).alias("id"), sketch(F.col(text_col)).alias("s"))
                  .select("id", "s.*"), "sketches")
    nodes = rows.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("n_shingles", "registers")).alias("s")).select("set_id", "first", "copies", "s.*")
    nodes = staged(nodes, "nodes")

    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("registers", k * 2 + 1, BAND * 2))
                      for k in range(0, REGISTERS, BAND)])
    banded = nodes.select("set_id", F.explode(bands).alias("bucket"))
    shared = staged(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "buckets")
    members = staged(banded.join(shared, "bucket"), "members")
    involved = members.select("set_id").distinct()
    sketched = nodes.join(involved, "set_id", "left_semi").select("set_id", "n_shingles", "registers")

    holders = nodes.join(involved, "set_id", "left_semi").select("set_id", "first")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = staged(_full_sets(texts.join(holders, F.col("id").eqNullSafe(F.col("first")))), "sets")

    near = members.join(sketched, "set_id")
    links = staged(_confirmed(_pairs(near, _best_pairs), sets), "links")
    roots = component_roots(links)

    grouped = members.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "bucket", "n", "set_id", F.coalesce("root", "set_id").alias("root"))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter(
        "low != high").select("bucket")
    rest = grouped.join(mixed, "bucket", "left_semi").join(sketched, "set_id").join(sets, "set_id")
    more = staged(_pairs(rest, _missing_links), "links")
    roots = component_roots(links.union(more))

    linked = nodes.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first", "copies", F.coalesce("root", "set_id").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("copies").alias("documents"))
    components = staged(linked.join(smallest.filter("documents > 1"), "root").select("set_id", "component_id"),
                        "components")
    return rows.join(components, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
