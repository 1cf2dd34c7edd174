"""Exact token counts by a two-tier lookup, without shuffling pieces of text.

A first pass finds the most frequent pieces of the whole corpus; their token
counts make a small table that every worker gets. A second pass looks pieces
up in it and encodes only the others, through a cache in the worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tokens import piece_tokenizer

TABLE_SIZE = 20_000
COUNTED_PIECES = 400_000


def _frequent(texts: DataFrame, path: str) -> list[str]:
    """The ``TABLE_SIZE`` most frequent pieces.

    A piece with a share of the corpus has at least that share in some task,
    so each task reports only the pieces above a share of 1 in ``TABLE_SIZE``.
    A task that meets too many pieces forgets those seen once, which can only
    make the table slightly worse, never a count.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, found, total = piece_tokenizer(path), Counter(), 0
        for frame in frames:
            for text in frame["text"]:
                pieces = tokenizer.pieces(text or "") or ()
                found.update(pieces)
                total += len(pieces)
                if len(found) > COUNTED_PIECES:
                    found = Counter({piece: n for piece, n in found.items() if n > 1})
        often = [(piece, n) for piece, n in found.items() if n * TABLE_SIZE >= total]
        yield pd.DataFrame(often, columns=["piece", "n"])

    counts = texts.mapInPandas(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row["piece"] for row in counts.orderBy(F.desc("n"), "piece").limit(TABLE_SIZE).collect()]


def token_counter(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> Column:
    """Column with the number of tokens of ``text_col``.

    Counts whole texts as the tokenizers library does without added begin or
    end tokens; strings of added tokens inside a text count as those tokens.
    Null and empty texts have none. ``docs`` is read once for the table.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    tokenizer = piece_tokenizer(tokenizer_path)
    count = tokenizer.count
    table = docs.sparkSession.sparkContext.broadcast({p: count(p) for p in _frequent(texts, tokenizer_path)})

    @F.pandas_udf("long")
    def counts(column: pd.Series) -> pd.Series:
        local, frequent, totals = piece_tokenizer(tokenizer_path), table.value, []
        for text in column:
            pieces = local.pieces(text or "")
            if pieces is None:
                totals.append(len(local.whole(text or "")))
                continue
            known = [frequent.get(piece) for piece in pieces]
            totals.append(sum(n if n is not None else local.count(piece) for n, piece in zip(known, pieces)))
        return pd.Series(totals, dtype="int64")

    return counts(F.col(text_col))
