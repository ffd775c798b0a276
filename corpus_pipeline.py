"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes the documents that the one before kept and returns
a DataFrame; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import exact_dedup, near_dedup, packing, repeated_passages, toxicity
from clickscope.llm.queries import TOXIC_SCORE, read_documents
from clickscope.plans.common import materialize
from clickscope.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold; all labels may be learnt from."""
    score = toxicity.toxicity_score(spark, toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return docs.where(score("text") < TOXIC_SCORE)


def _with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` and a ``row_key`` that no two rows share, in the order of the ids; null for rows without an id.

    Ids serve as keys unless some repeat; then the rows are numbered and stored.
    """
    most = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    if (most or 0) < 2:
        return docs.withColumn("row_key", F.col("doc_id"))
    numbered = docs.orderBy("doc_id", "text").withColumn("row_key", F.monotonically_increasing_id())
    keyed = numbered.withColumn("row_key", F.when(F.col("doc_id").isNotNull(), F.col("row_key")))
    return materialize(spark, keyed, f"{new_run_dir(spark, 'row-keys')}/documents")


def _keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that an operator keeps by their ``row_key``; documents without an id are kept."""
    dropped = decisions.where("not kept").select(F.col("doc_id").alias("row_key"))
    return docs.join(dropped, "row_key", "left_anti").drop("row_key")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    docs = _with_row_keys(spark, docs)
    return _keep(docs, exact_dedup.exact_duplicates(spark, docs, id_col="row_key"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    docs = _with_row_keys(spark, docs)
    return _keep(docs, near_dedup.near_duplicates(spark, docs, id_col="row_key"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that earlier documents have out of later ones; documents left empty by that go.

    Characters that a cut splits are dropped whole.
    """
    keyed = _with_row_keys(spark, docs)
    found = repeated_passages.repeated_passages(spark, keyed, id_col="row_key").where(F.size("spans") > 0)
    whole = repeated_passages.whole_characters("kept", "spans.start", "spans.end")
    cut = found.select(F.col("doc_id").alias("cut_id"), whole.alias("cut_text"))
    joined = keyed.join(cut, F.col("row_key") == F.col("cut_id"), "left").where("cut_id is null or cut_text != ''")
    changed = {"text": F.coalesce("cut_text", "text"),
               "n_chars": F.when(F.col("cut_id").isNull(), F.col("n_chars")).otherwise(F.char_length("cut_text").cast("long"))}
    return joined.select(*[changed[c].alias(c) if c in changed else c for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packing.pack(spark, docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each one's result stored before the next begins."""
    docs, folder = read_documents(spark, sf_dir), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
