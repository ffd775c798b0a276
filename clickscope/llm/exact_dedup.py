"""Exact duplicates of whole texts, white space ignored.

Texts are compared by the SHA-256 of what is left after deleting ASCII white
space. One text may make up a large part of the corpus, so frequent digests are
found first with a Misra-Gries summary (``approx_top_k``, a bounded number of
counters per partition, merged by Spark). Their winners are counted exactly with
a map-side aggregation and broadcast: at most ``FREQUENT_DIGESTS`` rows. Rows with
any other digest are grouped by an ordinary shuffle of small digest rows.
Everything runs in SQL functions; texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.plans.common import materialize
from clickscope.session import new_run_dir

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
FREQUENT_DIGESTS = 256
TRACKED_DIGESTS = 2048

# DuckDB statement of exact_duplicates over a view named documents.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS kept,
       text_sha256
FROM digests
"""


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the digest of the text without white space, and the text's length in code points."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.sha2(F.translate(text, ASCII_WHITE_SPACE, ""), 256).alias("text_sha256"),
                       F.char_length(text).cast("long").alias("n_chars"))


def _winners(digests: DataFrame) -> DataFrame:
    """Per digest the row that stays (longest text, then smallest id) and the number of rows."""
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").alias("id")))
    return (digests.groupBy("text_sha256").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("text_sha256", F.col("best.id").alias("keep_id"), "group_size"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest id.
    A null text counts as empty, and all texts of only white space are equal.
    A null id sorts before any other. Rows repeated with the same id share one
    decision. An empty table gives an empty result; other columns are ignored.
    """
    digests = materialize(spark, text_digests(docs, id_col, text_col), f"{new_run_dir(spark, 'exact-dedup')}/digests")
    frequent = (digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {TRACKED_DIGESTS})").alias("top"))
                .select(F.explode("top.item").alias("text_sha256")))
    winners = _winners(digests.join(F.broadcast(frequent), "text_sha256", "left_semi"))
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    rare = marked.where(F.col("group_size").isNull()).select(digests.columns)
    shuffled = rare.select("doc_id", "text_sha256").join(_winners(rare), "text_sha256")
    return _decisions(marked.where(F.col("group_size").isNotNull())).unionByName(_decisions(shuffled))


def _decisions(rows: DataFrame) -> DataFrame:
    kept: Column = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
