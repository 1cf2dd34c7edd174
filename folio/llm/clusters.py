"""k-means over whole-number vectors, with zone maps that spare comparisons.

Vectors are sorted along a Hilbert curve, so neighbours in the order are close
to each other, and stored in blocks with the smallest and largest value of
every component. The distances from a centroid to the nearest and the farthest
corner of that box bound its distance to every vector inside. So most blocks
only compare their vectors with a few centroids, and still find the nearest.

All sums are sums of whole numbers, so the result doesn't depend on how rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.storage import staged

BLOCK_VECTORS = 256
#: Curve cells of a component: below, around and above its mean.
CELL_BITS = 2
#: Largest component for which no distance or dot product leaves 63 bits, and for which doubles are exact.
LARGEST, LARGEST_IN_DOUBLES = 1 << 26, 1 << 21


def whole_numbers(vector: Column, dimensions: int, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null unless there are ``dimensions``, all finite."""
    sound = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve, as rows of bits, of points with whole coordinates below ``2 ** bits``.

    From the highest bit down, each coordinate's bit turns or mirrors the
    lower bits of the first one; what is left is a Gray code of the place.
    """
    x, n = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(high, below, swapped)
            x[i] ^= swapped
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    return np.stack([(x[i] >> level) & 1 for level in range(bits - 1, -1, -1) for i in range(n)], axis=1)


def _on_curve(vector: Column, means: list[float], spreads: list[float]) -> Column:
    @F.pandas_udf("binary")
    def key(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        values = (np.stack(vectors.to_list()) - np.array(means)) / np.maximum(spreads, 1e-9)
        cells = np.clip(np.floor(values) + 2, 0, (1 << CELL_BITS) - 1)
        return pd.Series([row.tobytes() for row in np.packbits(hilbert_keys(cells, CELL_BITS).astype(np.uint8), axis=1)])

    return key.asNondeterministic()(vector)


def zone_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Blocks of vectors along the curve, with the box around each, in shared storage.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers. Equal
    vectors are dealt by their ids, so that no task gets all copies of one.
    """
    stats = (vectors.select(F.posexplode("vector").alias("k", "x")).groupBy("k")
             .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("spread"), F.max(F.abs("x")).alias("most")).orderBy("k").collect())
    if any(row["most"] > LARGEST for row in stats):
        raise ValueError(f"components beyond {LARGEST} are too large for exact distances")
    keys = _on_curve(F.col("vector"), [row["mean"] for row in stats], [row["spread"] for row in stats])
    ordered = vectors.withColumn("place", keys).repartitionByRange("place", "id").sortWithinPartitions("place", "id")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK_VECTORS):
                part = frame.iloc[start:start + BLOCK_VECTORS]
                values = np.stack(part["vector"].to_list()).astype("<i4")
                yield pd.DataFrame({"ids": [part["id"].astype("Int64").to_list()], "vectors": [values.tobytes()],
                                    "low": [values.min(axis=0)], "high": [values.max(axis=0)]})

    return staged(ordered.select("id", "vector").mapInPandas(
        pack, "ids array<long>, vectors binary, low array<int>, high array<int>"), "zone-blocks")


def possible_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside a box."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside ** 2).sum(axis=1) <= (farthest ** 2).sum(axis=1).min())


def nearest(block: pd.Series, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a block, the nearest centroid of each (of equal ones the first), and the squared distance."""
    low, high = (np.asarray(block[side], np.int64) for side in ("low", "high"))
    vectors = np.frombuffer(block["vectors"], "<i4").reshape(-1, len(low)).astype(np.int64)
    chosen = possible_centroids(low, high, centroids)
    small = max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) <= LARGEST_IN_DOUBLES
    kind = np.float64 if small else np.int64
    near, points = centroids[chosen].astype(kind), vectors.astype(kind)
    distances = (points ** 2).sum(axis=1)[:, None] - 2 * points @ near.T + (near ** 2).sum(axis=1)
    best = distances.argmin(axis=1)
    return vectors, chosen[best], distances[np.arange(len(best)), best].astype(np.int64)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the floor of the mean of its vectors, or the old place if it has none."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for frame in frames:
            for _, block in frame.iterrows():
                vectors, cluster, _ = nearest(block, centroids)
                counts += np.bincount(cluster, minlength=len(centroids))
                for k in np.unique(cluster):
                    sums[k] += vectors[cluster == k].sum(axis=0)
        yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": counts, "sums": list(sums)})

    parts = blocks.select("vectors", "low", "high").mapInPandas(add, "cluster int, n long, sums array<long>")
    totals = (parts.filter("n > 0").select("cluster", "n", F.posexplode("sums").alias("k", "x"))
              .groupBy("cluster", "k").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each component of a centroid
        moved[row["cluster"], row["k"]] = int(row["x"]) // row["n"]
    return moved


@dataclass
class Clusters:
    """Where each vector belongs, and the final centroids."""

    #: ``id``, ``cluster`` and ``distance``, the squared distance to the centroid.
    members: DataFrame
    centroids: np.ndarray

    def digests(self) -> list[str]:
        """SHA-256 of each centroid's components, written in decimal with commas between them."""
        return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in self.centroids.tolist()]


def cluster(vectors: DataFrame, k: int, rounds: int, dimensions: int = 64, scale: int = 256, seed: int = 2,
            id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Assign every sound vector to one of ``k`` centroids after ``rounds`` moves.

    Vectors of another length, or with a null or infinite component, are left
    out. The first centroids are the vectors whose ids hash lowest, so fewer
    vectors than ``k`` give fewer centroids. Repeated rows count each time.
    Vectors without an id are assigned too, but only start as a centroid if
    others run out.
    """
    sound = staged(vectors.select(F.col(id_col).cast("long").alias("id"),
                                  whole_numbers(F.col(vector_col), dimensions, scale).alias("vector"))
                   .filter("vector is not null"), "vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = sound.orderBy(first.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.array([row["vector"] for row in start], np.int64).reshape(-1, dimensions)
    schema = "id long, cluster int, distance long"
    if not len(centroids):
        return Clusters(sound.sparkSession.createDataFrame([], schema), centroids)
    blocks = zone_blocks(sound, dimensions)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, block in frame.iterrows():
                _, chosen, distance = nearest(block, centroids)
                yield pd.DataFrame({"id": pd.array(list(block["ids"]), dtype="Int64"), "cluster": chosen, "distance": distance})

    return Clusters(staged(blocks.mapInPandas(assign, schema), "clusters"), centroids)
