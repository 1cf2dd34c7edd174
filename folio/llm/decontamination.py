"""Find benchmark items inside documents by their min-hash shingles.

A short item inside a long document has next to no Jaccard similarity with
it, so the sketch estimates containment instead: the share of the item's
minimum shingles, one for each hash function, that the document contains.
Items are partitioned by size, and each size class has as many hash functions
as it needs. Every candidate is then checked on all shingles of the item.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.shingles import batches, mix, shingle_sets

CONTAINED_PERCENT = 75
SKETCH_SHARE = 0.25
SMALL_CLASS, SMALL_SKETCH, LARGE_SKETCH = 8, 16, 32
BLOCK_BYTES = 16 << 20


@dataclass
class ItemIndex:
    """Items of one block: all shingles, and which items a min-hash shingle stands for."""

    sets: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> ItemIndex:
        sets = [s for batch in batches(texts) for s in shingle_sets(batch)]
        found = []
        for item, shingles in enumerate(sets):
            if len(shingles):
                hashes = SMALL_SKETCH if len(shingles) < SMALL_CLASS else LARGE_SKETCH
                seeds = mix(np.arange(1, hashes + 1, dtype=np.uint64))
                chosen, times = np.unique(mix(shingles[None, :] ^ seeds[:, None]).argmin(axis=1), return_counts=True)
                found += [(shingles[c], item, n / hashes) for c, n in zip(chosen, times)]
        keys = np.array([f[0] for f in found], np.uint64)
        order = np.argsort(keys, kind="stable")
        return cls(sets, keys[order], np.array([f[1] for f in found], np.int64)[order],
                   np.array([f[2] for f in found])[order])

    def inside(self, document: np.ndarray) -> list[tuple[int, int]]:
        """Items that a document contains, with the number of shared shingles."""
        low, high = np.searchsorted(self.keys, document, "left"), np.searchsorted(self.keys, document, "right")
        hits = [np.arange(a, b) for a, b in zip(low[low < high], high[low < high])]
        if not hits:
            return []
        hits = np.concatenate(hits)
        estimate = np.bincount(self.items[hits], self.weights[hits])
        result = []
        for item in np.flatnonzero(estimate >= SKETCH_SHARE):
            shared = len(np.intersect1d(self.sets[item], document, assume_unique=True))
            if 100 * shared >= CONTAINED_PERCENT * len(self.sets[item]):
                result.append((int(item), shared))
        return result


def _found(index: ItemIndex, text: Column) -> Column:
    @F.pandas_udf("item array<int>, shared array<int>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [index.inside(s) for batch in batches(texts) for s in shingle_sets(batch)]
        return pd.DataFrame({"item": [[r[0] for r in row] for row in rows],
                             "shared": [[r[1] for r in row] for row in rows]})

    # Declared so that a filter on the result doesn't search every text again.
    return found.asNondeterministic()(text)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[tuple[list, ItemIndex]]:
    """Items in blocks of bounded size, so that a worker never holds them all."""
    items = benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = size // BLOCK_BYTES + 1
    blocks = []
    for block in range(number):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(number)) == block).collect()
        blocks.append(([row["id"] for row in rows], ItemIndex.of([row["text"] for row in rows])))
    return blocks


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and item of which it has 75 % of the shingles.

    Gives both ids, ``n_shingles`` of the item and ``n_shared``. Items and
    documents without words never match. An item of fewer than five words
    matches only a document that consists of just these words. Equal items
    match alike. Each block of the benchmark takes one pass over ``docs``.
    """
    kind = benchmark.schema[item_id_col].dataType.simpleString()
    result = None
    for ids, index in _blocks(benchmark, item_id_col, item_text_col):
        names = docs.sparkSession.createDataFrame(
            [(n, id_, len(s)) for n, (id_, s) in enumerate(zip(ids, index.sets))],
            f"item int, item_id {kind}, n_shingles long")
        matches = docs.select(F.col(id_col).alias("id"), _found(index, F.col(text_col)).alias("f")).select(
            "id", F.explode(F.arrays_zip("f.item", "f.shared")).alias("m"))
        rows = matches.join(names, F.col("m.item") == F.col("item")).select(
            F.col("id").alias(id_col), F.col("item_id").alias(item_id_col), "n_shingles",
            F.col("m.shared").cast("long").alias("n_shared"))
        result = rows if result is None else result.union(rows)
    return result


def without_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    for _, index in _blocks(benchmark, item_id_col, item_text_col):
        docs = docs.filter(F.size(_found(index, F.col(text_col))["item"]) == 0)
    return docs
