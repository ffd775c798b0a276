"""Ingest of the raw behaviour log into a typed event table and a quarantine.

One pass classifies every line and writes both outputs in a single Parquet
write partitioned by ``status`` and UTC ``day``: accepted events land under
``status=accepted/day=YYYY-MM-DD`` (so day filters prune files) and rejected lines,
with their reason, under ``status=rejected``. Times outside the years 1 to 9999 (an
export in milliseconds, say) have no calendar day and share one folder. The output
takes its place when complete, so a rerun replaces the previous one as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.time import DAY_MS
from clickscope.plans.common import report_location
from clickscope.session import ensure_utc
from clickscope.sources import event_log, folders, tables

EVENT_COLUMNS = ["line_id", "user_id", "item_id", "category_id", "behavior", "ts_ms"]
REJECT_COLUMNS = ["line_id", "line", "reason"]
WRITTEN_SCHEMA = ("line_id long, user_id string, item_id string, category_id string, behavior string, "
                  "ts_ms long, line string, reason string, status string, day date")


# Days since 1970 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896


class RejectedLineError(ValueError):
    """Raised by a strict ingest when any line fails validation."""


def utc_day(ts_ms: str | Column) -> Column:
    """The UTC calendar day of an epoch-ms time, or null outside the years 1 to 9999."""
    ms = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    days = F.floor(ms / F.lit(DAY_MS))
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.try_cast("int")))


def ingest_output(classified: DataFrame) -> DataFrame:
    """The rows of one ingest write: typed fields for accepted lines, text and reason for rejects."""
    accepted = F.col("outcome") == event_log.ACCEPTED
    return classified.select(
        *EVENT_COLUMNS,
        F.when(~accepted, F.col("line")).alias("line"),
        F.when(~accepted, F.col("outcome")).alias("reason"),
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        F.when(accepted, utc_day("ts_ms")).alias("day"))


def run_ingest(spark: SparkSession, lines: DataFrame, out_root: str, strict: bool = False) -> None:
    """Classify ``lines`` and write events and quarantine as the whole content of ``out_root``.

    Strict mode checks for a rejected line first and fails before writing
    anything; the check stops at the first reject it finds.
    """
    classified = event_log.classify_lines(lines)
    if strict:
        first = event_log.rejected_lines(classified).limit(1).collect()
        if first:
            row = first[0]
            raise RejectedLineError(f"line {row['line_id']} rejected ({row['reason']}): {row['line']!r}")
    staged = folders.staging_path(out_root)
    # Rows of one day meet before the write, so a day has few files; Spark splits large days.
    (ingest_output(classified).hint("rebalance", "status", "day")
     .write.mode("errorifexists").partitionBy("status", "day").parquet(staged))
    folders.put_in_place(spark, staged, out_root)


def read_events(spark: SparkSession, out_root: str) -> DataFrame:
    """The current typed event table of an ingest root (with its ``day`` partition column)."""
    return spark.read.schema(WRITTEN_SCHEMA).parquet(out_root).where("status = 'accepted'").drop("line", "reason", "status")


def read_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """The current quarantine of an ingest root."""
    return spark.read.schema(WRITTEN_SCHEMA).parquet(out_root).where("status = 'rejected'").select(*REJECT_COLUMNS)


def ingest_behavior_log(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Ingest ``behavior_lines`` of ``data_dir``; returns the accepted events as written."""
    ensure_utc(spark)
    root = report_location(spark, "behavior_log", out_root)
    run_ingest(spark, tables.read_behavior_lines(spark, data_dir), root, strict)
    return read_events(spark, root).select(*EVENT_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Ingest ``behavior_lines`` of ``data_dir``; returns the quarantined lines as written."""
    ensure_utc(spark)
    root = report_location(spark, "behavior_log_rejects", out_root)
    run_ingest(spark, tables.read_behavior_lines(spark, data_dir), root)
    return read_rejects(spark, root)


def ingest_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct texts per parse outcome: ``outcome, lines, distinct_texts``."""
    return event_log.quality_summary(event_log.classify_lines(tables.read_behavior_lines(spark, data_dir)))


# DuckDB statements of the three results, over a ``behavior_lines`` view.
INGESTED_EVENTS_SQL = event_log.ACCEPTED_LINES_SQL

REJECTED_LINES_SQL = f"""
SELECT line_id, line, outcome AS reason FROM ({event_log.CLASSIFIED_LINES_SQL})
WHERE outcome <> 'accepted'
"""

INGEST_QUALITY_SQL = f"""
SELECT outcome, count(*) AS lines, count(DISTINCT line) AS distinct_texts
FROM ({event_log.CLASSIFIED_LINES_SQL}) GROUP BY outcome
"""
