"""Shards of nearly equal bytes that keep equal texts together.

The corpus is an ordered list of indivisible units, each the documents whose
text hashes to the same value, and a shard is a contiguous run of units. A
binary search finds the smallest capacity for which a greedy pass needs no
more than the wanted number of shards; the cuts then lie as evenly as that
capacity allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.numbering import number_rows
from folio.llm.storage import staged

UNITS = 65_536


def smallest_capacity(prefix: list[int], shards: int) -> int:
    """Least capacity with which ``shards`` greedy runs cover all units."""
    units = len(prefix) - 1

    def fits(capacity: int) -> bool:
        end = 0
        for _ in range(shards):
            end = bisect_right(prefix, prefix[end] + capacity) - 1
        return end == units

    low, high = 0, prefix[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """First unit of every shard but the first.

    Among the cuts that keep each shard within the smallest capacity, each one
    is placed nearest to an even share of what is left.
    """
    prefix = [0, *accumulate(sizes)]
    capacity = smallest_capacity(prefix, shards)
    earliest = [len(sizes)] * (shards + 1)
    for k in range(shards - 1, 0, -1):
        earliest[k] = max(0, bisect_left(prefix, prefix[earliest[k + 1]] - capacity))
    cuts, last = [], 0
    for k in range(1, shards):
        share = prefix[last] + (prefix[-1] - prefix[last]) / (shards - k + 1)
        near = bisect_left(prefix, share)
        if near and share - prefix[near - 1] <= prefix[min(near, len(sizes))] - share:
            near -= 1
        latest = bisect_right(prefix, prefix[last] + capacity) - 1
        last = max(last, earliest[k], min(near, latest))
        cuts.append(last)
    return cuts


def shard_of(unit: Column, sizes: dict[int, int], shards: int) -> Column:
    """Shard of a unit as one expression.

    A unit at least as large as an even share of the rest gets a shard of its
    own, so that it doesn't leave other shards empty.
    """
    left, rest, own = shards, sum(sizes.values()), []
    for number in sorted(sizes, key=lambda u: (-sizes[u], u)):
        if left == 1 or sizes[number] * left < rest:
            break
        own.append(number)
        left, rest = left - 1, rest - sizes[number]
    ordered = sorted(sizes.keys() - own)
    column = F.lit(0)
    for first in cut([sizes[u] for u in ordered], left):
        column = column + (unit >= (ordered[first] if first < len(ordered) else UNITS)).cast("int")
    for k, number in enumerate(own):
        column = F.when(unit == number, left + k).otherwise(column)
    return column


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    units: int = UNITS) -> DataFrame:
    """Shard, place in it, size and checksum of every document.

    ``size`` is the UTF-8 length plus 1 for the separator that follows a text;
    a null text counts as empty. Documents with equal texts share a shard. The
    driver gets one size for each of at most ``units`` units, whatever the
    number of documents; with more units than texts, nearly every unit is one
    text. Empty tables give an empty result; repeated rows and null ids keep a
    row each. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit")), "shard-sizes")
    sizes = {row["unit"]: row["size"] for row in rows.groupBy("unit").agg(F.sum("size").alias("size")).collect()}
    placed = number_rows(rows.withColumn("shard", shard_of(F.col("unit"), sizes, shards)), "shard", F.col("id"), "slot")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), "slot")
