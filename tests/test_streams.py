"""Streaming jobs against the exact final results, in one or many micro-batches, across restarts."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import assert_same_result, data_dir, duck, write_table
from clickscope.streaming import jobs


ARRIVAL_ORDER = {"user_behavior": "log_offset", "behavior_lines": "line_id", "page_requests": "request_id"}
# How far behind its original a second copy of a row is delivered, in rows.
COPY_LAG_ROWS = 300


def split_in_arrival_order(source_dir: str, table: str, out_dir: str, parts: int, first: int = 0,
                           last: int | None = None, copy_lag: int = COPY_LAG_ROWS) -> None:
    """Write the table's rows as ``parts`` appended files (``first`` to ``last``), in arrival order.

    Arrival follows the table's offset column; a repeated offset's second copy
    is moved ``copy_lag`` rows later, so copies can land in a later file.
    """
    rows = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    offsets = rows.column(ARRIVAL_ORDER[table]).to_pandas()
    by_offset = offsets.sort_values(kind="mergesort")
    position = np.arange(len(by_offset), dtype=float)
    position[by_offset.duplicated(keep="first").to_numpy()] += copy_lag + 0.5
    arrival = by_offset.index.to_numpy()[position.argsort(kind="mergesort")]
    rows = rows.take(pa.array(arrival))
    step = -(-rows.num_rows // parts)
    for i in range(first, parts if last is None else last):
        pq.write_table(rows.slice(i * step, step), os.path.join(out_dir, f"{table}-{i:04d}.parquet"))


def by_arrival(folder, table):
    """Views over appended files, whose offsets are the order in which rows arrive when each file is read by itself."""
    con, order = duck(data_dir("odd")), ARRIVAL_ORDER[table]
    con.execute(f"""CREATE OR REPLACE VIEW {table} AS SELECT * EXCLUDE filename
                    REPLACE (regexp_extract(filename, '-([0-9]+)[.]parquet$', 1)::BIGINT * 1000000000000000 + {order} AS {order})
                    FROM read_parquet('{folder}/{table}-*.parquet', filename = true)""")
    return con


HOUR, START = 3600, 1_772_409_600


def behavior_file(folder, number, rows):
    """A file of page views of item ``i``, from pairs of offset and time."""
    offsets, times = zip(*rows, strict=True)
    n = len(rows)
    write_table(folder, f"user_behavior-{number}", {"log_offset": offsets, "user_id": ["u"] * n, "item_id": ["i"] * n, "category_id": ["c"] * n,
                                                    "behavior": ["pv"] * n, "ts_sec": times})


@pytest.mark.parametrize("files,views", [
    # A copy that comes after all its windows closed counts no more.
    ([[(1, START), (2, START + 9 * HOUR)], [(1, START)]], 24),
    # A new row with an older offset is late too, and makes no window of later rows close.
    ([[(5, START), (6, START + 9 * HOUR)], [(2, START), (7, START + 9 * HOUR)]], 36),
    # A row that is late for some windows counts in the others.
    ([[(1, START), (2, START + HOUR // 2 + 5)], [(3, START)]], 12 + 12 + 6),
    # A late file with old offsets still moves the watermark for the rows after it.
    ([[(5, START)], [(1, START + 9 * HOUR), (9, START)]], 24)])
def test_late_files(spark, scratch, files, views):
    for number, rows in enumerate(files):
        behavior_file(scratch, number, rows)
    found = jobs.stream_sliding_item_views(spark, scratch, max_files_per_trigger=1)
    assert sum(row.views for row in found.collect()) == views
    assert_same_result(found, by_arrival(scratch, "user_behavior"), jobs.STREAM_SLIDING_ITEM_VIEWS_SQL)
