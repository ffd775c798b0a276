"""Event-time watermarks in arrival order, and what they make late.

A row's *prior maximum* is the greatest event time among rows that arrived
before it (a smaller arrival offset); its watermark is that maximum minus the
allowed delay. A windowed stream keeps a row in a window only while the window's
end is still above the row's watermark.

The prior maximum is a prefix maximum over the whole log, which a plain
unpartitioned window would compute in a single task. Here it is computed in
blocks instead: the arrival offsets are cut into ranges of about
``rows_per_block`` rows (more on very large inputs, so that there are at most
2^20 blocks), each block computes its own running maximum in parallel, and a
small table of per-block maxima (one row per block) supplies what came before
each block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators.parts import parts_for
from clickscope.operators.windows import window_sums

DEFAULT_ROWS_PER_BLOCK = 1 << 17
# Per-block maxima are broadcast only below this many blocks (16 bytes each).
MAX_BROADCAST_BLOCKS = 1 << 20


def order_stats(events: DataFrame, order_col: str = "log_offset", ts_ms_col: str = "ts_ms"):
    """``lo, hi, n, max_ts`` of the timed rows: the order range, row count and latest time."""
    timed = events.where(F.col(ts_ms_col).isNotNull() & F.col(order_col).isNotNull())
    return timed.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"),
                     F.count(F.lit(1)).alias("n"), F.max(ts_ms_col).alias("max_ts")).first()


def with_prior_max(events: DataFrame, order_col: str = "log_offset", ts_ms_col: str = "ts_ms",
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, seed_max_ms: int | None = None,
                   stats=None) -> DataFrame:
    """Add ``prior_max_ms``: the greatest ``ts_ms`` over rows with a smaller ``order_col``.

    Rows without a time are dropped (they neither have nor move a watermark).
    Rows sharing an order value are copies of one arrival and get the same
    value. ``seed_max_ms`` is the maximum seen before this input (for
    continuing a stream); rows with no earlier time and no seed get null.
    ``stats`` may pass the result of ``order_stats`` when the caller has it.
    """
    timed = events.where(F.col(ts_ms_col).isNotNull() & F.col(order_col).isNotNull())
    stats = stats if stats is not None else order_stats(events, order_col, ts_ms_col)
    if stats is None or not stats["n"]:
        return timed.withColumn("prior_max_ms", F.lit(None).cast("long"))
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    # Blocks grow with the input so that their table stays broadcastable and its
    # single-partition running maximum stays small: at most 2^20 blocks.
    rows_per_block = max(rows_per_block, math.ceil(n / MAX_BROADCAST_BLOCKS))
    width = max(1, math.ceil((hi - lo + 1) * rows_per_block / n))
    n_blocks = (hi - lo) // width + 1

    blocked = timed.withColumn("_block", F.expr(f"(`{order_col}` - {lo}) div {width}"))
    return prior_max_in_blocks(blocked, ["_block"], order_col, ts_ms_col, seed_max_ms, n_blocks, n).drop("_block")


def prior_max_in_blocks(events: DataFrame, block_cols: list[str], order_col: str, ts_ms_col: str = "ts_ms",
                        seed_max_ms: int | None = None, n_blocks: int | None = None, count: int | None = None) -> DataFrame:
    """Add ``prior_max_ms`` to timed rows that lie in blocks, ordered by ``block_cols`` and within by ``order_col``.

    ``n_blocks``, where known, allows a broadcast of the per-block maxima; ``count`` is the number of rows, where known.
    """
    inside = Window.partitionBy(*block_cols).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = events.repartition(parts_for(events, count), *block_cols).withColumn("_local_prior", F.max(ts_ms_col).over(inside))

    # One row per block; the unpartitioned running max over it is bounded by the number of blocks.
    block_max = events.groupBy(*block_cols).agg(F.max(ts_ms_col).alias("_bmax"))
    earlier = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    before = block_max.select(*block_cols, F.max("_bmax").over(earlier).alias("_before_block"))
    if n_blocks is not None and n_blocks <= MAX_BROADCAST_BLOCKS:
        before = F.broadcast(before)
    seed = F.lit(seed_max_ms).cast("long")
    return (local.join(before, block_cols, "left")
            .withColumn("prior_max_ms", F.greatest(F.col("_local_prior"), F.col("_before_block"), seed))
            .drop("_local_prior", "_before_block"))


def with_watermark_ms(events: DataFrame, delay_ms: int, order_col: str = "log_offset",
                      ts_ms_col: str = "ts_ms", seed_max_ms: int | None = None) -> DataFrame:
    """Add ``prior_max_ms`` and ``wm_ms = prior_max_ms - delay_ms`` (null: no watermark yet)."""
    return (with_prior_max(events, order_col, ts_ms_col, seed_max_ms=seed_max_ms)
            .withColumn("wm_ms", F.col("prior_max_ms") - F.lit(delay_ms)))


def late_arrivals(events: DataFrame, delay_ms: int = 5_000, order_col: str = "log_offset",
                  ts_ms_col: str = "ts_ms") -> DataFrame:
    """Rows whose time is more than ``delay_ms`` behind everything that arrived before.

    One row per arrival offset (copies collapse): ``log_offset, user_id, ts_ms,
    prior_max_ms, behind_ms``.
    """
    marked = with_prior_max(events, order_col, ts_ms_col)
    late = marked.where(F.col(ts_ms_col) < F.col("prior_max_ms") - F.lit(delay_ms))
    return (late.dropDuplicates([order_col])
            .select(order_col, "user_id", ts_ms_col, "prior_max_ms",
                    (F.col("prior_max_ms") - F.col(ts_ms_col)).alias("behind_ms")))


def first_open_window(ts_ms_col: str, wm_col: str, size_ms: int, slide_ms: int):
    """Index (0-based, in end order) of the first of a row's sliding windows still open.

    A row's windows end at ``first_end + i * slide_ms`` for ``i < size/slide``;
    those with an end above the row's watermark are open, a suffix of them. A
    null watermark keeps all; the result ``size/slide`` keeps none.
    """
    n_windows = size_ms // slide_ms
    first_end = t.next_boundary(ts_ms_col, slide_ms)
    # Smallest i with first_end + i*slide > wm.
    gap = F.col(wm_col) - first_end
    needed = F.when(gap < 0, F.lit(0)).otherwise(F.floor(gap / F.lit(slide_ms)).cast("long") + F.lit(1))
    return F.when(F.col(wm_col).isNull(), F.lit(0).cast("long")).otherwise(
        F.least(needed, F.lit(n_windows).cast("long")))


def open_pane_counts(events: DataFrame, key: str, size_ms: int, slide_ms: int, ts_ms_col: str = "ts_ms",
                     wm_col: str = "wm_ms", period_ms: int = t.DAY_MS, parts: int = 1, slices: int = 1) -> DataFrame:
    """Rows per key, pane and first window still open to them: ``period, key, pane_end_ms, open_from_ms, n``.

    A pane is the slide-long interval that a row falls in. A row that is late for some of
    its windows still counts in the later ones, from the one ending at ``open_from_ms``;
    rows late for all are left out. On-time rows make one count per key and pane.
    Rows are dealt once, by the ``period`` that ``open_from_ms`` lies in and ``slices`` of its
    keys and panes, so counts can be stored by period without another shuffle.
    """
    pane_end = t.next_boundary(ts_ms_col, slide_ms)
    opened = (events.select(key, pane_end.alias("pane_end_ms"), first_open_window(ts_ms_col, wm_col, size_ms, slide_ms).alias("_skipped"))
              .where((F.col("_skipped") < size_ms // slide_ms) & F.try_add("pane_end_ms", F.lit(size_ms - slide_ms)).isNotNull())
              .select(key, "pane_end_ms", (F.col("pane_end_ms") + F.col("_skipped") * slide_ms).alias("open_from_ms")))
    dealt = (opened.withColumns({"period": t.floor_to("open_from_ms", period_ms), "_slice": F.pmod(F.xxhash64(key, "pane_end_ms"), F.lit(slices))})
             .repartition(parts, "period", "_slice"))
    return dealt.groupBy("period", "_slice", key, "pane_end_ms", "open_from_ms").agg(F.count(F.lit(1)).alias("n")).drop("_slice")


def closed_window_counts(panes: DataFrame, key: str, size_ms: int, slide_ms: int, after_ms: int | None,
                         upto_ms: int | None) -> DataFrame:
    """Sums of ``open_pane_counts`` for the windows that end after ``after_ms`` and by ``upto_ms``: ``key, window_end_ms, n``."""
    first, last = F.col("open_from_ms"), F.col("pane_end_ms") + F.lit(size_ms - slide_ms)
    if after_ms is not None:
        first = F.greatest(first, F.lit((after_ms // slide_ms + 1) * slide_ms))
    if upto_ms is not None:
        last = F.least(last, F.lit(upto_ms // slide_ms * slide_ms))
    spans = panes.select(key, "n", first.alias("first_ms"), last.alias("last_ms")).where("first_ms <= last_ms")
    parts = parts_for(panes)
    if size_ms == slide_ms:
        return (spans.select(key, F.col("first_ms").alias("window_end_ms"), "n").repartition(parts, key, "window_end_ms")
                .groupBy(key, "window_end_ms").agg(F.sum("n").alias("n")))
    return window_sums(spans.repartition(parts, key), key, slide_ms, "n")
