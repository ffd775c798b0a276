"""Windowed counts of a live log, each window emitted once when the watermark passes its end.

Lateness is decided per row: a row counts toward a window only while the window's end is
above the greatest time that arrived before the row, minus the allowed delay. Spark's own
watermark moves once per micro-batch, so the jobs keep theirs in a small note beside the
checkpoint and do the rest with plain DataFrame operators in ``foreachBatch``:

1. The micro-batch's rows get their watermarks and are counted per key and pane (the
   interval between two window ends).
2. The pane counts are added to a table partitioned by time. A replayed micro-batch
   replaces what its first attempt wrote.
3. Windows whose end the watermark has passed are summed from the panes of one window
   length and handed on.

So a micro-batch costs what it brings plus one window length of counts, however long the
stream has run, and a backlog is worked off in as many micro-batches as the source gives.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickscope.functions import time as t
from clickscope.operators.parts import ROWS_PER_PART, parts_for
from clickscope.operators.watermark import closed_window_counts, open_pane_counts
from clickscope.sources import folders
from clickscope.streaming.logs import LiveLog

# Pane counts are stored in folders of this many window lengths: few to write for a backlog, few to read for one window.
PERIOD_WINDOWS = 12
# Slices of a period are dealt to parts by chance; several small ones per part even that out.
SLICES_PER_PART = 4

Emit = Callable[[DataFrame, int | str], None]


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {query.exception()}")
    return query


def start_each_batch(df: DataFrame, checkpoint: str, handler, trigger: str | None = None) -> StreamingQuery:
    """Start ``handler`` on each micro-batch; available-now without ``trigger``, else live."""
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    query = writer.start()
    return await_done(query) if trigger is None else query


@dataclass(frozen=True)
class WindowedCounts:
    """Counts per ``key`` and window of the rows that ``keep`` holds for; ``emit`` takes closed windows and a batch name.

    Emitted rows are ``key, window_end_ms, n``. ``root`` holds the counts and the progress.
    """

    spark: SparkSession
    root: str
    key: str
    keep: str
    size_ms: int
    slide_ms: int
    delay_ms: int
    emit: Emit

    def _progress(self) -> dict:
        return json.loads(folders.read_note(self.spark, f"{self.root}/progress.json") or '{"batch": -1, "max_ts_ms": null}')

    def _watermark(self, max_ts_ms: int | None) -> int | None:
        return None if max_ts_ms is None else max_ts_ms - self.delay_ms

    def _panes(self, after_ms: int | None, upto_ms: int | None) -> DataFrame:
        """Stored counts of the periods that windows ending in ``(after_ms, upto_ms]`` can take from."""
        table, periods, length = f"{self.root}/panes", [], PERIOD_WINDOWS * self.size_ms
        for name in folders.names_in(self.spark, table):
            if name.startswith("period="):
                period = int(name.partition("=")[2])
                if (after_ms is None or period + length > after_ms - self.size_ms) and (upto_ms is None or period <= upto_ms):
                    periods.append(f"{table}/{name}")
        schema = T.StructType([T.StructField(self.key, T.StringType()), *(T.StructField(c, T.LongType()) for c in ("pane_end_ms", "open_from_ms", "n"))])
        if not periods:
            return self.spark.createDataFrame([], schema)
        panes = self.spark.read.schema(schema).option("basePath", table).parquet(*periods)
        if after_ms is not None:  # the scan skips what no open window takes from
            panes = panes.where(F.col("pane_end_ms") > after_ms - self.size_ms)
        return panes if upto_ms is None else panes.where(F.col("open_from_ms") <= upto_ms)

    def _close(self, batch: int | str, after_ms: int | None, upto_ms: int | None) -> None:
        panes = self._panes(after_ms, upto_ms)
        self.emit(closed_window_counts(panes, self.key, self.size_ms, self.slide_ms, after_ms, upto_ms), batch)

    def take(self, log: LiveLog, batch: DataFrame, number: int) -> None:
        """Count one micro-batch and emit the windows it closes; the progress is noted last, so a replay completes it."""
        before = self._progress()
        if before["batch"] >= number:
            return
        seen = before["max_ts_ms"]
        rows, length = log.with_position(batch), PERIOD_WINDOWS * self.size_ms
        if log.in_blocks:  # parsing text again costs more than keeping it; a table is read again
            rows.persist()
        try:
            stats = log.stats(rows)
            latest = stats["max_ts"]
            if latest is not None:
                stamped = log.with_watermark(rows, seen, self.delay_ms, stats).where(F.col(self.key).isNotNull())
                parts, periods = parts_for(rows, stats["n"]), rows.agg(F.approx_count_distinct(t.floor_to("ts_ms", length))).first()[0]
                slices = max(1, SLICES_PER_PART * (stats["n"] // ROWS_PER_PART) // periods)
                counts = open_pane_counts(stamped, self.key, self.size_ms, self.slide_ms, period_ms=length, parts=parts, slices=slices)
                (counts.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("period", "batch").parquet(f"{self.root}/panes"))
        finally:
            if log.in_blocks:
                rows.unpersist()
        latest = max((x for x in (seen, latest) if x is not None), default=None)
        old, new = self._watermark(seen), self._watermark(latest)
        if new is not None and (old is None or new // self.slide_ms > old // self.slide_ms):
            self._close(number, old, new)
        folders.write_note(self.spark, f"{self.root}/progress.json", json.dumps({"batch": number, "max_ts_ms": latest}))

    def finish(self) -> None:
        """End the input: emit the windows still open. Repeating it emits nothing twice."""
        last = self._progress()
        if last["batch"] >= 0:
            self._close(f"{last['batch']:012d}-end", self._watermark(last["max_ts_ms"]), None)

    def run(self, log: LiveLog, checkpoint: str, end_of_input: bool = True, trigger: str | None = None) -> None:
        """Process what is available, and with ``end_of_input`` all windows; with ``trigger`` start live instead."""
        # Rows that don't count still move the watermark, so they stay, without a key.
        rows = log.rows.where("ts_ms is not null").select(*log.order, "ts_ms", F.when(F.expr(self.keep), F.col(self.key)).alias(self.key))
        start_each_batch(rows, checkpoint, lambda batch, number: self.take(log, batch, number), trigger)
        if trigger is None and end_of_input:
            self.finish()
