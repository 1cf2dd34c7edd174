"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import staged


def _to_smallest(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link every node's neighbours (all larger, or all smaller ones) to its smallest neighbour."""
    if keep_larger:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = links.join(smallest, F.col("a") == F.col("node"))
    if keep_larger:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
        smallest.select(F.col("node").alias("a"), F.col("low").alias("b")))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node but the roots.

    ``links`` has the columns ``a`` and ``b`` of one orderable type. Each round
    re-links larger and then smaller neighbours to the smallest one, which
    turns every component into a star in a number of rounds that grows with
    the logarithm of its size; a round's links are stored, so nothing is
    recomputed. Null ends and self-links are ignored.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = staged(_to_smallest(_to_smallest(links, True), False).distinct(), "links")
