"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.session import ensure_utc, new_run_dir, work_dir


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used where one result feeds several outputs (a table and a text feed): the
    result is computed once, and the lineage is cut at shared storage, so a lost
    executor re-reads the table instead of recomputing the job.
    """
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    ensure_utc(spark)
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def feed_location(spark: SparkSession, feed: str, given: str | None = None) -> str:
    """Where a result feed lives: ``given``, or one stable folder per feed that every run appends to."""
    return given.rstrip("/") if given else f"{work_dir(spark)}/clickscope/feeds/{feed}"


def report_location(spark: SparkSession, report: str, given: str | None = None) -> str:
    """Where a replaceable report lives: ``given``, or one stable folder per report that the next run replaces."""
    return given.rstrip("/") if given else f"{work_dir(spark)}/clickscope/reports/{report}"
