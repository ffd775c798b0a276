"""Windowed counts over event time: sliding and tumbling.

Sliding counts share work between overlapping windows ("No Pane, No Gain", Li et
al., 2005): rows are first counted per key and *pane* (the slide-long interval
they fall in). A pane count then adds to all ``size / slide`` windows that contain
it: the sum rises at the first of them and falls after the last. Running sums of
these changes give each key's windows in order of time, so no count is copied per
window, and only finished sums leave the task.

Rows are always grouped by key and pane, so a hot key (a scraper account, a
promoted item) spreads over as many groups as it has panes rather than landing in
one task. What a key sends on is bounded by its panes, not by its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions import time as t
from clickscope.operators.parts import parts_for

DEFAULT_SIZE_MS = t.HOUR_MS
DEFAULT_SLIDE_MS = 5 * t.MINUTE_MS


def _keys(keys: str | list[str] | tuple[str, ...]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def slides_per_window(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_ms // slide_ms


def window_sums(spans: DataFrame, keys: str | list[str], slide_ms: int, count_col: str = "views") -> DataFrame:
    """Sums of ``n`` per key and window end: ``*keys, window_end_ms, <count_col>``.

    ``spans`` holds ``*keys, first_ms, last_ms, n``: a count that adds to the windows ending from
    ``first_ms`` to ``last_ms``, both multiples of ``slide_ms``.
    """
    keys = _keys(keys)
    changes = spans.select(*keys, F.inline(F.array(
        F.struct(F.expr(f"first_ms div {slide_ms}").alias("_at"), F.col("n").alias("_change")),
        F.struct(F.expr(f"last_ms div {slide_ms} + 1").alias("_at"), (-F.col("n")).alias("_change")))))
    in_time = Window.partitionBy(*keys).orderBy("_at")
    steps = changes.select(*keys, "_at", F.sum("_change").over(in_time).alias(count_col), F.lead("_at").over(in_time).alias("_next"))
    ends = F.sequence(F.col("_at") * slide_ms, (F.col("_next") - 1) * slide_ms, F.lit(slide_ms))
    return (steps.where((F.col(count_col) > 0) & (F.col("_at") < F.col("_next")))
            .select(*keys, F.explode(ends).alias("window_end_ms"), count_col))


def sums_of_slides(slides: DataFrame, keys: str | list[str], size_ms: int, slide_ms: int, parts: int,
                   count_col: str = "views") -> DataFrame:
    """Counts per key and window of ``size_ms``, from ``*keys, window_end_ms, <count_col>`` of windows as long as the slide."""
    keys = _keys(keys)
    spans = slides.select(*keys, F.col("window_end_ms").alias("first_ms"), F.col(count_col).alias("n"),
                          F.try_add("window_end_ms", F.lit(size_ms - slide_ms)).alias("last_ms"))
    return window_sums(spans.where("last_ms is not null").repartition(parts, *keys), keys, slide_ms, count_col)


def sliding_counts(events: DataFrame, keys: str | list[str] = "item_id",
                   ts_ms_col: str = "ts_ms", size_ms: int = DEFAULT_SIZE_MS,
                   slide_ms: int = DEFAULT_SLIDE_MS, count_col: str = "views",
                   pre_aggregate_panes: bool = True, many_keys: bool = False) -> DataFrame:
    """Rows per key in every window of ``size_ms`` ending at a multiple of ``slide_ms``.

    Output: ``*keys, window_start_ms, window_end_ms, <count_col>``; one row per
    key and window holding at least one row. Each row counts in
    ``size_ms / slide_ms`` windows; with ``size_ms == slide_ms`` the windows
    tumble and one aggregation suffices. Set ``many_keys`` where a key seldom repeats
    within a slide, as items do: rows are then dealt to tasks before they are counted,
    as counts per input split would fill memory and save little.
    """
    keys, n_windows = _keys(keys), slides_per_window(size_ms, slide_ms)
    if n_windows == 1 or pre_aggregate_panes:
        parts = parts_for(events)
        rows = events.select(*keys, t.next_boundary(ts_ms_col, slide_ms).alias("window_end_ms"))
        if many_keys:
            rows = rows.repartition(parts, *keys, "window_end_ms")
        counts = rows.groupBy(*keys, "window_end_ms").agg(F.count(F.lit(1)).alias(count_col))
        if n_windows > 1:
            counts = sums_of_slides(counts, keys, size_ms, slide_ms, parts, count_col)
    else:
        fanned = events.select(
            *keys, F.explode(t.sliding_window_ends(ts_ms_col, size_ms, slide_ms)).alias("window_end_ms"))
        counts = fanned.groupBy(*keys, "window_end_ms").agg(F.count(F.lit(1)).alias(count_col))
    return counts.select(*keys, (F.col("window_end_ms") - F.lit(size_ms)).alias("window_start_ms"),
                         "window_end_ms", F.col(count_col).cast("long").alias(count_col))


def tumbling_counts(events: DataFrame, keys: str | list[str], ts_ms_col: str = "ts_ms",
                    size_ms: int = t.HOUR_MS, count_col: str = "events") -> DataFrame:
    """Rows per key and epoch-aligned window ``[window_start_ms, +size_ms)``."""
    keys = _keys(keys)
    return (events.groupBy(t.floor_to(ts_ms_col, size_ms).alias("window_start_ms"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col)))


def distinct_per_window(events: DataFrame, value_col: str, ts_ms_col: str = "ts_ms",
                        size_ms: int = t.HOUR_MS, count_col: str = "active_users") -> DataFrame:
    """Exact number of distinct ``value_col`` per epoch-aligned tumbling window.

    Spark plans the distinct count as a partial de-duplication on (window,
    value) before the shuffle and a count after it, so one heavy user costs one
    row per window and partition, and no window gathers its raw rows.
    """
    start = t.floor_to(ts_ms_col, size_ms)
    return (events.groupBy(start.alias("window_start_ms"))
            .agg(F.countDistinct(value_col).alias(count_col))
            .select("window_start_ms", F.try_add(F.col("window_start_ms"), F.lit(size_ms)).alias("window_end_ms"),
                    count_col))


def approx_distinct_per_window(events: DataFrame, value_col: str, ts_ms_col: str = "ts_ms",
                               size_ms: int = t.HOUR_MS, count_col: str = "active_users",
                               relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value_col`` per tumbling window, from HyperLogLog++ sketches.

    Memory per window is fixed by ``relative_sd`` (0.01 is 2^14 registers),
    whatever the number of rows; sketches merge across partitions.
    """
    start = t.floor_to(ts_ms_col, size_ms)
    return (events.groupBy(start.alias("window_start_ms"))
            .agg(F.approx_count_distinct(value_col, rsd=relative_sd).cast("double").alias(count_col))
            .select("window_start_ms", F.try_add(F.col("window_start_ms"), F.lit(size_ms)).alias("window_end_ms"),
                    count_col))
