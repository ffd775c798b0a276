"""Live logs: streams of timed rows that know their order of arrival.

What is read together in one micro-batch arrives in the order of the log, and after
everything that earlier micro-batches read. A stored table has an offset column for that
order. In a text log, lines follow one another as they stand in its files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators.watermark import DEFAULT_ROWS_PER_BLOCK, order_stats, prior_max_in_blocks, with_prior_max
from clickscope.sources import event_log
from clickscope.sources.tables import stream_table

POSITION = "position"


@dataclass(frozen=True)
class LiveLog:
    """A stream with ``ts_ms``; ``order`` has its offset column, or the columns that order its blocks of lines."""

    rows: DataFrame
    order: tuple[str, ...]
    in_blocks: bool = False

    def with_position(self, batch: DataFrame) -> DataFrame:
        """One micro-batch with all it takes to order its rows; call it before any shuffle."""
        return batch.withColumn(POSITION, F.monotonically_increasing_id()) if self.in_blocks else batch

    def stats(self, batch: DataFrame) -> Row:
        """Of the timed rows: ``n``, the latest time ``max_ts``, and the range of their order."""
        return order_stats(batch, POSITION if self.in_blocks else self.order[0])

    def with_watermark(self, batch: DataFrame, seed_max_ms: int | None, delay_ms: int, stats: Row) -> DataFrame:
        """Timed rows with ``wm_ms``: the greatest time that arrived before, in the batch or earlier, minus the delay."""
        if self.in_blocks:  # a block of a file may hold millions of lines, so it is cut further
            cut = batch.withColumn("_cut", F.expr(f"{POSITION} div {DEFAULT_ROWS_PER_BLOCK}"))
            stamped = prior_max_in_blocks(cut, [*self.order, "_cut"], POSITION, seed_max_ms=seed_max_ms, count=stats["n"])
        else:
            stamped = with_prior_max(batch, self.order[0], seed_max_ms=seed_max_ms, stats=stats)
        return stamped.withColumn("wm_ms", F.col("prior_max_ms") - F.lit(delay_ms))


def table_log(spark: SparkSession, data_dir: str, table: str, offset: str, max_files_per_trigger: int | None = None) -> LiveLog:
    """Appended Parquet files of a stored log."""
    rows = stream_table(spark, data_dir, table, max_files_per_trigger).withColumn("ts_ms", t.seconds_to_ms("ts_sec"))
    return LiveLog(rows, (offset,))


def text_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> LiveLog:
    """Appended text files of the behaviour log; rejected lines are left out."""
    lines = event_log.stream_lines(spark, path, max_files_per_trigger)
    return LiveLog(event_log.typed_lines(lines), event_log.FILE_ORDER, in_blocks=True)
