"""Length buckets with least padding, and batches of a token budget in them.

Training pads every sequence of a batch to one length. From the histogram of
all sequence lengths, dynamic programming picks the bucket lengths for which
the whole corpus needs the fewest padding tokens. Each bucket is then cut into
batches that fill the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.numbering import number_rows
from folio.llm.storage import staged

MAX_LENGTH = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The lengths, at most ``buckets``, that pad the sequences least.

    ``least[j]`` is the least padded size of the shortest ``j`` different
    lengths with the buckets so far; one more bucket ends at each ``j``.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    before = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()])]).astype(np.float64)
    least = np.append(0.0, lengths * before[1:])
    cuts = [np.zeros(len(least), np.int64)]
    for _ in range(min(buckets, len(lengths)) - 1):
        new, cut = np.zeros(len(least)), np.zeros(len(least), np.int64)
        for j in range(1, len(least)):
            total = least[:j] + lengths[j - 1] * (before[j] - before[:j])
            cut[j] = total.argmin()
            new[j] = total[cut[j]]
        least = new
        cuts.append(cut)
    chosen, j = [], len(lengths)
    for cut in reversed(cuts):
        if j:
            chosen.append(int(lengths[j - 1]))
            j = int(cut[j])
    return chosen[::-1]


def pack(lengths: DataFrame, id_col: str = "doc_id", tokens_col: str = "n_tokens", max_length: int = MAX_LENGTH,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place of every sequence in a batch.

    ``lengths`` has one row for each document. Longer ones than ``max_length``
    are cut into several sequences, so no token is dropped; documents without
    tokens, or with a null number, have none. Gives the id, ``part`` (from 0),
    ``first_token``, ``length``, ``bucket_length`` (to which the sequence is
    padded), ``batch`` and ``row`` in it (both from 0 in each bucket). A batch
    has ``batch_tokens`` // ``bucket_length`` rows, at least one; only the last
    one of a bucket may have fewer. Other columns are ignored. The driver gets
    one count for each length up to ``max_length``.
    """
    tokens = F.col("n_tokens")
    parts = (lengths.select(F.col(id_col).alias("id"), F.col(tokens_col).cast("long").alias("n_tokens"))
             .filter(tokens > 0)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((tokens - 1) / max_length).cast("int"))))
             .withColumn("first_token", F.col("part").cast("long") * max_length)
             .withColumn("length", F.least(F.lit(max_length), tokens - F.col("first_token")).cast("int"))
             .drop("n_tokens"))
    parts = staged(parts, "sequences")
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    padded = F.lit(None).cast("int")
    for length in reversed(bucket_lengths(histogram, buckets)):
        padded = F.when(F.col("length") <= length, length).otherwise(padded)
    numbered = number_rows(parts.withColumn("bucket_length", padded), "bucket_length", F.struct("id", "part"), "place")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    return numbered.select(F.col("id").alias(id_col), "part", "first_token", "length", "bucket_length",
                           F.floor(F.col("place") / rows).alias("batch"), (F.col("place") % rows).cast("int").alias("row"))
