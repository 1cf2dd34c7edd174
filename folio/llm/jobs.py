"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (byte_pairs, clusters, decontamination, main_text, near_duplicates, packing, phrases, quality,
                       repeats, sharding, token_counts, token_files, tokens, toxicity)
from folio.llm.storage import new_folder, staged
from folio.sources.tables import read_table

CONTEXT_TOKENS = 1024
END_ID = 2
#: Whole texts that an encoder holds at once, with their ids.
BATCH_TEXTS = 256


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line and text counts of every document and whether it is worth keeping."""
    docs = read_table(spark, root, "documents").select("doc_id", quality.text_quality(F.col("text")).alias("q"))
    return docs.select("doc_id", "q.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document; its smallest document is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to passages that an earlier document has."""
    return repeats.remove_repeats(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return decontamination.find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    files = token_files.write_tokens(read_table(spark, root, "documents"), new_folder(spark, "tokens"),
                                     tokenizer_file(), END_ID)
    return token_files.read_tokens(files)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = read_table(spark, root, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_counter(docs, tokenizer_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a third of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, root, "labels").filter(~held_out).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_texts(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Batches of the token sequences of ``docs``."""
    return packing.pack(docs.select("doc_id", tokens.token_length(F.col("text"), tokenizer_file()).alias("n_tokens")))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language that hold together most."""
    return phrases.collocations(read_table(spark, root, "documents"), longest=3, least=10, top=2000)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding among 40, with how tight its cluster and the whole are."""
    found = clusters.cluster(read_table(spark, root, "embeddings"), k=40, rounds=5)
    centroids = spark.createDataFrame(list(enumerate(found.digests())), "number int, centroid_sha256 string")
    tight = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # Both sides have at most a row for each cluster.
    report = tight.join(centroids, F.col("cluster") == F.col("number")).crossJoin(tight.agg(F.sum("cluster_inertia").alias("inertia")))
    return (found.members.join(F.broadcast(report.drop("cluster")), F.col("cluster") == F.col("number"))
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents").select("doc_id", byte_pairs.encode(F.col("text"), path).alias("ids"))
    digests = docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode(F.col("ids"), path).cast("binary"), 256).alias("decoded_sha256"))
    return staged(digests, "byte-pairs", BATCH_TEXTS)
