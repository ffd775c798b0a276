"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder that holds ``documents.parquet``,
``labels.parquet`` or ``embeddings.parquet``, runs one operator over the whole table and
returns a row per document or result, with digests in place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import (byte_bpe, exact_dedup, near_dedup, packing, ranked_search, repeated_passages, repeated_windows, sharding,
                            token_counts, toxicity, vector_search)

TOXIC_SCORE = 0.7
SHARDS = 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every text and back: token count and digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.default_ranks()
    tokens = byte_bpe.decode(byte_bpe.encode(read_documents(spark, data_dir), ranks), ranks)
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens laid out in training sequences of 4096."""
    return packing.pack(spark, read_documents(spark, data_dir), packing.default_tokenizer())


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of equal texts stays."""
    return exact_dedup.exact_duplicates(spark, read_documents(spark, data_dir))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 50 bytes that earlier documents have takes from each document."""
    found = repeated_passages.repeated_passages(spark, read_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector among all others, in steps of 1/64."""
    vectors = vector_search.scaled_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return near_dedup.near_duplicates(spark, read_documents(spark, data_dir), percent=85, words=3)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document among 8, and its shard among 9; ids alone decide the shard."""
    return sharding.shard_rows(read_documents(spark, data_dir), SHARDS).withColumn("law", F.lit("key"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs, labels = read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    score = toxicity.toxicity_score(spark, toxicity.train(docs, labels.where(~toxicity.held_out())))
    return (docs.select("doc_id", toxicity.held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unigram pieces each text has."""
    return token_counts.token_counts(read_documents(spark, data_dir), token_counts.default_vocabulary())


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that score highest for the text of each benchmark item."""
    return ranked_search.top_documents(spark, read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def documents_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing windows of 50 words that earlier documents have takes from each document."""
    found = repeated_windows.repeated_windows(spark, read_documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.stop - span.start)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
