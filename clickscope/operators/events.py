"""Row-level operators over the typed behaviour log: event time, filters, day ends.

None of these shuffle; they stay inside one whole-stage-codegen span, and their
filters sit on source columns so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions import time as t

PAGE_VIEW = "pv"
BEHAVIORS = ("pv", "cart", "fav", "buy")


def with_event_time(events: DataFrame, ts_sec_col: str = "ts_sec") -> DataFrame:
    """Add ``ts_ms`` (epoch ms) and ``ts`` (timestamp) from epoch seconds; null stays null."""
    return (events.withColumn("ts_ms", t.seconds_to_ms(ts_sec_col))
            .withColumn("ts", t.ms_to_timestamp("ts_ms")))


def event_time(events: DataFrame) -> DataFrame:
    """One row per input row: ``log_offset, ts_ms, ts``."""
    ts_ms = t.seconds_to_ms("ts_sec")
    return events.select("log_offset", ts_ms.alias("ts_ms"), t.ms_to_timestamp(ts_ms).alias("ts"))


def behavior_filter(events: DataFrame, behavior: str = PAGE_VIEW,
                    behavior_col: str = "behavior") -> DataFrame:
    """Rows whose behaviour equals ``behavior`` exactly.

    Case-sensitive, untrimmed and without Unicode folding; null never matches.
    Repeated rows stay repeated.
    """
    return events.where(F.col(behavior_col) == F.lit(behavior))


def keyed_events(events: DataFrame, *required: str, behavior: str | None = None,
                 ts_sec_col: str = "ts_sec") -> DataFrame:
    """Events with ``ts_ms`` whose ``required`` columns and time are all present.

    ``behavior`` optionally keeps one exact behaviour value. Filters are on the
    source columns, so they reach the scan.
    """
    cond = F.col(ts_sec_col).isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    if behavior is not None:
        cond = cond & (F.col("behavior") == F.lit(behavior))
    return events.where(cond).withColumn("ts_ms", t.seconds_to_ms(ts_sec_col))


def with_day_end(events: DataFrame, ts_ms_col: str = "ts_ms") -> DataFrame:
    return events.withColumn("day_end_ms", t.day_end(ts_ms_col))


def day_end(events: DataFrame) -> DataFrame:
    """``log_offset, ts_ms, day_end_ms`` for every row with a time; repeats kept."""
    timed = keyed_events(events)
    return timed.select("log_offset", "ts_ms", t.day_end("ts_ms").alias("day_end_ms"))
