"""Structured Streaming forms of the clickstream jobs.

Every job reads its log as an unbounded stream of appended files, keeps its state and
progress under one job folder, and writes each micro-batch's output exactly once (see
``committed.CommittedOutput``). A restart with the same folder resumes where the
previous run stopped.

Trending items, visitors and daily activity are windowed counts (``windows.py``). With
``end_of_input`` (the default) the available input is the whole input, and windows still
open are emitted at its end; leave it off for a run that a later run will continue. With
``trigger`` (for example ``"1 minute"``) the queries start live on that processing-time
trigger and keep running (``spark.streams.active``); the function returns the result table
as it stands, which grows as windows close.

Risk alerts need no window: an ``applyInPandasWithState`` function keeps each
user's count per UTC day, alerts in the micro-batch where the threshold is
reached. Counts have no timeout, so a row of any age still counts.
State is grouped by (hash bucket of the user, day), so one vectorised Python
call serves many users instead of one call per user-day.
Before grouping, each Arrow batch keeps only the first rows of a user-day that could
still matter, so one very active user sends few rows to the state function.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from clickscope.functions import text
from clickscope.functions import time as t
from clickscope.operators import activity
from clickscope.operators.ranking import top_n
from clickscope.plans.ingest import WRITTEN_SCHEMA, ingest_output, utc_day
from clickscope.session import ensure_utc, new_run_dir
from clickscope.sources import event_log, sinks
from clickscope.sources.tables import stream_table
from clickscope.streaming.committed import CommittedOutput
from clickscope.streaming.logs import LiveLog, table_log, text_log
from clickscope.streaming.windows import WindowedCounts, await_done, start_each_batch

# The state function runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIZE_MS = t.HOUR_MS
SLIDE_MS = 5 * t.MINUTE_MS
HOT_ITEMS_DELAY_MS = 5_000
ACTIVE_USERS_DELAY_MS = 0
DAILY_DELAY_MS = 1_000
DEFAULT_THRESHOLD = activity.DEFAULT_THRESHOLD


@dataclass
class JobFolder:
    """Checkpoints, window counts and outputs of one streaming job."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> CommittedOutput:
        return CommittedOutput(f"{self.root}/{name}", fmt, partition_by)


@dataclass(frozen=True)
class Run:
    """How far a run goes: to the end of the input, to the end of what is there, or on and on by a trigger."""

    end_of_input: bool = True
    trigger: str | None = None


def job_folder(spark: SparkSession, job: str, root: str | None) -> JobFolder:
    ensure_utc(spark)
    return JobFolder(root.rstrip("/") if root else new_run_dir(spark, job))


def _behavior_log(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> LiveLog:
    return table_log(spark, data_dir, "user_behavior", "log_offset", max_files_per_trigger)


# ---------------------------------------------------------------- sliding counts

ITEM_VIEWS = "behavior = 'pv' and item_id is not null"


def _ranked_schema(key: str) -> str:
    return f"window_start_ms long, window_end_ms long, rnk long, {key} string, views long"


def _top_job(spark: SparkSession, log: LiveLog, folder: JobFolder, key: str, keep: str, delay_ms: int, n: int, run: Run) -> DataFrame:
    """The ``n`` most frequent keys of every closed sliding hour; each leaderboard is also fed as text."""
    result, feed = folder.output("result"), folder.output("feed", fmt="text")

    def emit(counts: DataFrame, batch: int | str) -> None:
        counts = counts.select(key, (F.col("window_end_ms") - SIZE_MS).alias("window_start_ms"), "window_end_ms", F.col("n").alias("views"))
        result.write(spark, batch, top_n(counts, "window_end_ms", "views", key, n).select("window_start_ms", "window_end_ms", "rnk", key, "views"))
        boards = text.leaderboards(spark.read.schema(_ranked_schema(key)).parquet(result.batch_path(batch)), key_col=key)
        feed.write(spark, batch, boards.orderBy("window_end_ms").select(F.col("report").alias("value")))

    WindowedCounts(spark, f"{folder.root}/windows", key, keep, SIZE_MS, SLIDE_MS, delay_ms, emit).run(
        log, folder.checkpoint("windows"), run.end_of_input, run.trigger)
    return result.read(spark, _ranked_schema(key))


def stream_sliding_item_views(spark: SparkSession, data_dir: str, delay_ms: int = HOT_ITEMS_DELAY_MS,
                              root: str | None = None, max_files_per_trigger: int | None = None,
                              end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """Streaming page views per item and sliding hour over ``user_behavior`` files in ``data_dir``."""
    folder = job_folder(spark, "stream_sliding_item_views", root)
    result = folder.output("result")

    def emit(counts: DataFrame, batch: int | str) -> None:
        result.write(spark, batch, counts.select("item_id", (F.col("window_end_ms") - SIZE_MS).alias("window_start_ms"), "window_end_ms",
                                                 F.col("n").alias("views")))

    WindowedCounts(spark, f"{folder.root}/windows", "item_id", ITEM_VIEWS, SIZE_MS, SLIDE_MS, delay_ms, emit).run(
        _behavior_log(spark, data_dir, max_files_per_trigger), folder.checkpoint("windows"), end_of_input, trigger)
    return result.read(spark, "item_id string, window_start_ms long, window_end_ms long, views long")


def stream_hot_items(spark: SparkSession, data_dir: str, n: int = 5, delay_ms: int = HOT_ITEMS_DELAY_MS,
                     root: str | None = None, max_files_per_trigger: int | None = None,
                     end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """Streaming trending-items leaderboard; each closed window is ranked once and fed as text."""
    log = _behavior_log(spark, data_dir, max_files_per_trigger)
    ranked = _top_job(spark, log, job_folder(spark, "stream_hot_items", root), "item_id", ITEM_VIEWS, delay_ms, n, Run(end_of_input, trigger))
    return ranked.select("window_end_ms", "rnk", "item_id", "views")


def stream_hot_pages(spark: SparkSession, data_dir: str, n: int = 5, delay_ms: int = HOT_ITEMS_DELAY_MS,
                     root: str | None = None, max_files_per_trigger: int | None = None,
                     end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """Streaming top URLs of every sliding hour over ``page_requests`` files in ``data_dir``."""
    log = table_log(spark, data_dir, "page_requests", "request_id", max_files_per_trigger)
    return _top_job(spark, log, job_folder(spark, "stream_hot_pages", root), "url", "url is not null", delay_ms, n, Run(end_of_input, trigger))


# ---------------------------------------------------------------- tumbling windows

HOURLY_SCHEMA = "window_start_ms long, window_end_ms long, active_users long"
DAILY_SCHEMA = "user_id string, day_end_ms long, event_count long"


def _visitors_job(spark: SparkSession, log: LiveLog, folder: JobFolder, delay_ms: int, run: Run) -> DataFrame:
    """Distinct viewers of every closed hour, and the visitor feed's lines."""
    result, feed = folder.output("result"), folder.output("feed", fmt="text")

    def emit(counts: DataFrame, batch: int | str) -> None:  # a row per hour and user
        hourly = counts.groupBy((F.col("window_end_ms") - t.HOUR_MS).alias("window_start_ms"), "window_end_ms").agg(F.count(F.lit(1)).alias("active_users"))
        result.write(spark, batch, hourly)
        written = spark.read.schema(HOURLY_SCHEMA).parquet(result.batch_path(batch))
        feed.write(spark, batch, written.orderBy("window_start_ms").select(text.active_users_line().alias("value")))

    WindowedCounts(spark, f"{folder.root}/windows", "user_id", "behavior = 'pv' and user_id is not null", t.HOUR_MS, t.HOUR_MS, delay_ms, emit).run(
        log, folder.checkpoint("windows"), run.end_of_input, run.trigger)
    return result.read(spark, HOURLY_SCHEMA)


def stream_active_users(spark: SparkSession, data_dir: str, delay_ms: int = ACTIVE_USERS_DELAY_MS,
                        root: str | None = None, max_files_per_trigger: int | None = None,
                        end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """Streaming exact distinct page-viewing users per UTC hour, each hour emitted once."""
    return _visitors_job(spark, _behavior_log(spark, data_dir, max_files_per_trigger), job_folder(spark, "stream_active_users", root),
                         delay_ms, Run(end_of_input, trigger))


def _daily_job(spark: SparkSession, log: LiveLog, folder: JobFolder, delay_ms: int, run: Run) -> DataFrame:
    """Each user's events of every closed UTC day, also as ``user,count`` lines partitioned by day."""
    result, lines = folder.output("daily"), folder.output("daily_report", fmt="text", partition_by=("day",))

    def emit(counts: DataFrame, batch: int | str) -> None:
        result.write(spark, batch, counts.select("user_id", F.col("window_end_ms").alias("day_end_ms"), F.col("n").alias("event_count")))
        written = spark.read.schema(DAILY_SCHEMA).parquet(result.batch_path(batch))
        lines.write(spark, batch, written.select(text.daily_line().alias("value"), utc_day(F.col("day_end_ms") - F.lit(t.DAY_MS)).alias("day")))

    WindowedCounts(spark, f"{folder.root}/days", "user_id", "user_id is not null", t.DAY_MS, t.DAY_MS, delay_ms, emit).run(
        log, folder.checkpoint("days"), run.end_of_input, run.trigger)
    return result.read(spark, DAILY_SCHEMA)


def stream_daily_user_activity(spark: SparkSession, data_dir: str, delay_ms: int = DAILY_DELAY_MS,
                               root: str | None = None, max_files_per_trigger: int | None = None,
                               end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """Streaming per-user daily event counts, each user-day emitted once after its midnight.

    Also appends the ``user,count`` lines to a text output partitioned by day.
    """
    return _daily_job(spark, _behavior_log(spark, data_dir, max_files_per_trigger), job_folder(spark, "stream_daily_user_activity", root),
                      delay_ms, Run(end_of_input, trigger))


# ---------------------------------------------------------------- risk alerts

ALERT_SCHEMA = "user_id string, ts_ms long, event_count long"
ALERT_STATE_SCHEMA = "users array<string>, counts array<long>"
# Users are hashed into this many state groups per day. One Python call serves a
# whole group, vectorised over its users; more groups keep each group's state
# smaller on larger logs.
DEFAULT_STATE_BUCKETS = 256


def _alert_state(threshold: int, order: list[str]):
    """State function over one (user bucket, UTC day): each user's event count, capped at the threshold."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            users, counts = state.get
            known = pd.Series(list(counts), index=list(users), dtype="int64")
        else:
            known = pd.Series(dtype="int64")
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["user_id", *order], kind="mergesort")
        before = rows["user_id"].map(known).fillna(0).astype("int64").to_numpy()
        position = rows.groupby("user_id", sort=False).cumcount().to_numpy() + 1
        hit = (before < threshold) & (before + position == threshold)
        if hit.any():
            alerts = rows.loc[hit, ["user_id", "ts_ms"]].reset_index(drop=True)
            alerts["event_count"] = threshold
            yield alerts
        totals = known.add(rows.groupby("user_id", sort=False).size(), fill_value=0)
        totals = totals.clip(upper=threshold).astype("int64")
        state.update((totals.index.tolist(), totals.tolist()))

    return update


def _first_rows(threshold: int, order: list[str]):
    """Keep each batch's first ``threshold`` rows of a user-day; the counts are capped there anyway.

    ``position`` numbers the rows as they were read.
    """

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = 0
        for rows in batches:
            rows = rows.assign(position=range(read, read + len(rows))).sort_values(order, kind="mergesort")
            read += len(rows)
            yield rows[rows.groupby(["user_id", "day_start_ms"], sort=False).cumcount() < threshold]

    return trim


def alert_stream(log: LiveLog, threshold: int = DEFAULT_THRESHOLD, state_buckets: int = DEFAULT_STATE_BUCKETS) -> DataFrame:
    """Alerts of a live log with ``user_id``.

    Within a user and UTC day, rows are numbered in arrival order (micro-batch, then the
    log's own order); the row numbered ``threshold`` alerts, in the micro-batch that brings
    it. No row is too late: state is kept for every user-day seen.
    """
    rows = (log.rows.where(F.col("user_id").isNotNull() & F.col("ts_ms").isNotNull())
            .select(F.pmod(F.xxhash64("user_id"), F.lit(state_buckets)).alias("bucket"),
                    t.day_start("ts_ms").alias("day_start_ms"), "user_id", "ts_ms", *log.order))
    order = [*log.order, "position"]
    first = rows.mapInPandas(_first_rows(threshold, order), T.StructType([*rows.schema.fields, T.StructField("position", T.LongType())]))
    return (first.groupBy("bucket", "day_start_ms")
            .applyInPandasWithState(_alert_state(threshold, order), ALERT_SCHEMA, ALERT_STATE_SCHEMA, "append", "NoTimeout"))


def _alerts_job(spark: SparkSession, log: LiveLog, folder: JobFolder, threshold: int, label: str | None, trigger: str | None) -> DataFrame:
    result, feed = folder.output("alerts"), folder.output("alert_feed", fmt="text")

    def handle(batch: DataFrame, number: int) -> None:
        # A replay must run in full, or Spark's state would miss the batch.
        alerts = batch.persist()
        try:
            alerts.count()
            result.write(spark, number, alerts)
        finally:
            alerts.unpersist()
        written = spark.read.schema(ALERT_SCHEMA).parquet(result.batch_path(number))
        feed.write(spark, number, written.orderBy("ts_ms", "user_id").select(sinks.labelled(text.alert_line(), label).alias("value")))

    start_each_batch(alert_stream(log, threshold), folder.checkpoint("alerts"), handle, trigger)
    return result.read(spark, ALERT_SCHEMA)


def stream_risk_alerts(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                       label: str | None = sinks.ALERT_LABEL, root: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: str | None = None) -> DataFrame:
    """Streaming risk alerts: a user's ``threshold``-th event of a UTC day, in arrival order."""
    return _alerts_job(spark, _behavior_log(spark, data_dir, max_files_per_trigger), job_folder(spark, "stream_risk_alerts", root),
                       threshold, label, trigger)


def stream_risk_and_daily_report(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                                 delay_ms: int = DAILY_DELAY_MS, root: str | None = None,
                                 max_files_per_trigger: int | None = None,
                                 end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """One event stream, two queries with their own checkpoints: immediate alerts and the daily report."""
    folder, log = job_folder(spark, "stream_risk_and_daily_report", root), _behavior_log(spark, data_dir, max_files_per_trigger)
    alerts = _alerts_job(spark, log, folder, threshold, sinks.ALERT_LABEL, trigger)
    daily = _daily_job(spark, log, folder, delay_ms, Run(end_of_input, trigger))
    return (alerts.select(F.lit("alert").alias("kind"), "user_id", F.col("ts_ms").alias("time_ms"), "event_count")
            .unionByName(daily.select(F.lit("daily").alias("kind"), "user_id", F.col("day_end_ms").alias("time_ms"), "event_count")))


# ---------------------------------------------------------------- text log

def stream_text_log_reports(spark: SparkSession, path: str, root: str | None = None, max_files_per_trigger: int | None = None,
                            end_of_input: bool = True, trigger: str | None = None) -> DataFrame:
    """All jobs live on a growing folder of text files: every text they publish, as ``output, text``.

    ``output`` is ``hot_items`` (leaderboards), ``active_users`` (visitor lines), ``alert`` or ``daily``.
    Each job reads the files as a stream of its own, with its own feed and checkpoint under ``root``.
    Lines count in the order in which they stand in the files, the older file first.
    """
    folder, run = job_folder(spark, "stream_text_log_reports", root), Run(end_of_input, trigger)

    def job(name: str) -> tuple[LiveLog, JobFolder]:
        return text_log(spark, path, max_files_per_trigger), JobFolder(f"{folder.root}/{name}")

    ranked = _top_job(spark, *job("hot_items"), "item_id", ITEM_VIEWS, HOT_ITEMS_DELAY_MS, 5, run)
    hourly = _visitors_job(spark, *job("active_users"), ACTIVE_USERS_DELAY_MS, run)
    alerts = _alerts_job(spark, *job("alerts"), DEFAULT_THRESHOLD, sinks.ALERT_LABEL, trigger)
    daily = _daily_job(spark, *job("daily"), DAILY_DELAY_MS, run)
    return (text.leaderboards(ranked).select(F.lit("hot_items").alias("output"), F.col("report").alias("text"))
            .unionByName(hourly.select(F.lit("active_users").alias("output"), text.active_users_line().alias("text")))
            .unionByName(alerts.select(F.lit("alert").alias("output"), sinks.labelled(text.alert_line(), sinks.ALERT_LABEL).alias("text")))
            .unionByName(daily.select(F.lit("daily").alias("output"), text.daily_line().alias("text"))))


# ---------------------------------------------------------------- ingest

def stream_ingest_behavior_log(spark: SparkSession, data_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None, trigger: str | None = None) -> DataFrame:
    """Continuously parse appended raw lines into events and quarantine, each line exactly once.

    The Parquet file sink records every committed micro-batch in its metadata
    log, so a replayed batch never lands twice; output is partitioned by
    ``status`` and UTC ``day`` like the batch ingest.
    """
    folder = job_folder(spark, "stream_ingest_behavior_log", root)
    output = f"{folder.root}/behavior_log"
    lines = stream_table(spark, data_dir, "behavior_lines", max_files_per_trigger)
    rows = ingest_output(event_log.classify_lines(lines))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("status", "day")
              .option("checkpointLocation", folder.checkpoint("ingest")))
    if trigger is None:
        await_done(writer.trigger(availableNow=True).start(output))
    else:
        writer.trigger(processingTime=trigger).start(output)
    written = spark.read.schema(WRITTEN_SCHEMA).parquet(output)
    return (written.where(F.col("status") == "accepted")
            .select("line_id", "user_id", "item_id", "category_id", "behavior", "ts_ms"))


# DuckDB statements of the final results, over views named after the tables.
# A row's watermark is the greatest earlier event time (by arrival offset)
# minus the delay; rows of one offset share it.
_STAMPED = """
WITH arrivals AS (
  SELECT {order} AS o, max(ts_sec * 1000) AS ts_ms FROM {table} WHERE ts_sec IS NOT NULL GROUP BY {order}),
marks AS (
  SELECT o, max(ts_ms) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm_ms
  FROM arrivals)
SELECT s.*, s.ts_sec * 1000 AS ts_ms, m.wm_ms FROM {table} s JOIN marks m ON s.{order} = m.o
WHERE s.ts_sec IS NOT NULL
"""

_STREAM_SLIDING = """
SELECT k, window_end_ms - 3600000 AS window_start_ms, window_end_ms, count(*) AS views
FROM (SELECT k, wm_ms, ts_ms - ((ts_ms % 300000) + 300000) % 300000 + 300000 * i AS window_end_ms
      FROM ({rows}), range(1, 13) r(i))
WHERE wm_ms IS NULL OR window_end_ms > wm_ms
GROUP BY k, window_end_ms
"""

_VIEW_ROWS = _STAMPED.format(order="log_offset", table="user_behavior", delay=HOT_ITEMS_DELAY_MS)

STREAM_SLIDING_ITEM_VIEWS_SQL = f"""
SELECT k AS item_id, window_start_ms, window_end_ms, views
FROM ({_STREAM_SLIDING.format(rows=f"SELECT item_id AS k, ts_ms, wm_ms FROM ({_VIEW_ROWS}) "
                                    "WHERE behavior = 'pv' AND item_id IS NOT NULL")})
"""

STREAM_HOT_ITEMS_SQL = f"""
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id) AS rnk,
       item_id, views
FROM ({STREAM_SLIDING_ITEM_VIEWS_SQL}) QUALIFY rnk <= 5
"""

STREAM_HOT_PAGES_SQL = f"""
SELECT window_start_ms, window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, k) AS rnk, k AS url, views
FROM ({_STREAM_SLIDING.format(rows="SELECT url AS k, ts_ms, wm_ms FROM (" + _STAMPED.format(
    order="request_id", table="page_requests", delay=HOT_ITEMS_DELAY_MS) + ") WHERE url IS NOT NULL")})
QUALIFY rnk <= 5
"""

STREAM_ACTIVE_USERS_SQL = f"""
SELECT window_end_ms - 3600000 AS window_start_ms, window_end_ms, count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, wm_ms, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 + 3600000 AS window_end_ms
      FROM ({_STAMPED.format(order="log_offset", table="user_behavior", delay=ACTIVE_USERS_DELAY_MS)})
      WHERE behavior = 'pv' AND user_id IS NOT NULL)
WHERE wm_ms IS NULL OR window_end_ms > wm_ms
GROUP BY window_end_ms
"""

STREAM_DAILY_USER_ACTIVITY_SQL = f"""
SELECT user_id, day_end_ms, count(*) AS event_count
FROM (SELECT user_id, wm_ms, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 + 86400000 AS day_end_ms
      FROM ({_STAMPED.format(order="log_offset", table="user_behavior", delay=DAILY_DELAY_MS)})
      WHERE user_id IS NOT NULL)
WHERE wm_ms IS NULL OR day_end_ms > wm_ms
GROUP BY user_id, day_end_ms
"""

STREAM_RISK_ALERTS_SQL = """
SELECT user_id, ts_ms, n AS event_count
FROM (SELECT user_id, ts_sec * 1000 AS ts_ms,
             row_number() OVER (PARTITION BY user_id,
                                ts_sec * 1000 - ((ts_sec * 1000 % 86400000) + 86400000) % 86400000
                                ORDER BY log_offset) AS n
      FROM user_behavior WHERE user_id IS NOT NULL AND ts_sec IS NOT NULL)
WHERE n = 20
"""

STREAM_RISK_AND_DAILY_SQL = f"""
SELECT 'alert' AS kind, user_id, ts_ms AS time_ms, event_count FROM ({STREAM_RISK_ALERTS_SQL})
UNION ALL
SELECT 'daily' AS kind, user_id, day_end_ms AS time_ms, event_count FROM ({STREAM_DAILY_USER_ACTIVITY_SQL})
"""

# Every text that the jobs publish, over a ``user_behavior`` view whose offsets are the order of arrival.
STREAM_LOG_TEXTS_SQL = f"""
SELECT 'hot_items' AS output,
       repeat('=', 40) || chr(10) || 'Window End: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('No.' || rnk || ':  ItemID=' || item_id || '  Views=' || views || chr(10), '' ORDER BY rnk)
       || repeat('=', 40) || chr(10) AS text
FROM ({STREAM_HOT_ITEMS_SQL}) GROUP BY window_end_ms
UNION ALL
SELECT 'active_users', 'Window: ' || window_start_ms || ' ~ ' || window_end_ms || ' | Active Users: ' || active_users FROM ({STREAM_ACTIVE_USERS_SQL})
UNION ALL
SELECT 'alert', '{sinks.ALERT_LABEL}> [RISK DETECTED] Time:' || ts_ms || ' | User:' || user_id || ' | Action: Threshold Exceeded (' || event_count || ')'
FROM ({STREAM_RISK_ALERTS_SQL})
UNION ALL
SELECT 'daily', user_id || ',' || event_count FROM ({STREAM_DAILY_USER_ACTIVITY_SQL})
"""
