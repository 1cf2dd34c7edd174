"""From raw documents to training batches, one stored table after another.

Every stage is a function of (session, documents, table folder). All but the
last return the columns of ``documents``. ``run`` writes what a stage returns
to shared storage and reads it back for the next one, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontamination, jobs, near_duplicates, quality, repeats
from folio.llm.storage import staged
from folio.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failed lines, and the documents that aren't worth keeping."""
    judged = docs.withColumn("text", quality.cleaned_text(F.col("text"))).filter("text.kept")
    return _with_text(judged, docs, F.col("text.text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicate_groups(rows, id_col="_row")
    copies = groups.filter("_row != component_id").select(F.col("_row").alias("copy"))
    return rows.join(copies, F.col("_row") == F.col("copy"), "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else go.

    Only the cut texts travel to the other columns, not the old texts too.
    """
    rows = _numbered(docs)
    cut = (repeats.remove_repeats(rows, id_col="_row", keep_text=True)
           .filter("n_removed = 0 or trim(kept_text) != ''").select(F.col("_row").alias("cut_row"), "kept_text"))
    joined = cut.join(rows.drop("text"), F.col("cut_row") == F.col("_row"))
    return _with_text(joined, docs, F.col("kept_text"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every token sequence in a training batch."""
    return jobs.pack_texts(docs)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, in the order of ids.

    Ids that tell all rows apart are these numbers. Otherwise the rows are
    numbered in a stored copy, those without an id last.
    """
    number = F.col("doc_id").cast("long")
    unclear = docs.groupBy(number.alias("id")).agg(F.count(F.lit(1)).alias("n")).filter("id is null or n > 1")
    if unclear.isEmpty():
        return docs.withColumn("_row", number)
    # The place in the table parts rows with equal ids, so that they needn't be sorted in one task.
    ordered = docs.withColumn("_place", F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), "_place")
    return staged(ordered.drop("_place").withColumn("_row", F.monotonically_increasing_id()), "rows")


def _with_text(rows: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` with a new text and, if there is one, its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


STAGES = [
    ("quality rules", clean_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus")
    return docs
