"""Tables dealt to tasks by key, in parts that stay small however large the table is.

Spark merges small shuffle partitions into about one per core, so a task's share of a
table grows with the table. Where a task keeps, sorts or multiplies its share, it is
dealt here instead, into as many parts as the input asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickscope.sources import folders

PARTS_PER_SPLIT = 4
# Input splits grow with the table up to 128 MB, too much for one sort; these are about the same rows.
BYTES_PER_PART = 5_000_000
ROWS_PER_PART = 400_000
# A shuffle keeps a block per pair of parts. Beyond this many the parts grow instead, and Spark spills what memory can't hold.
MAX_PARTS = 10_000
# Spark writes rows straight to up to this many parts. With more, each task first keeps and sorts all rows of its input split.
DIRECT_PARTS = 200
# That takes more memory than a part of this many times the usual size, so parts grow so far before there are more.
LARGER_PARTS = 10


def _needed(rows: DataFrame, count: int | None) -> int:
    return folders.bytes_of(rows.sparkSession, rows.inputFiles()) // BYTES_PER_PART if count is None else count // ROWS_PER_PART


def small_parts_for(rows: DataFrame, count: int | None = None) -> int:
    """Parts that stay small at any size, for tasks that multiply their share."""
    return max(1, PARTS_PER_SPLIT * rows.rdd.getNumPartitions(), min(_needed(rows, count), MAX_PARTS))


def parts_for(rows: DataFrame, count: int | None = None) -> int:
    """Parts for all that is made of ``rows``: by their ``count`` where it is known, else by the size of their files."""
    parts = max(1, PARTS_PER_SPLIT * rows.rdd.getNumPartitions(), _needed(rows, count))
    return parts if parts <= DIRECT_PARTS else min(max(DIRECT_PARTS, parts // LARGER_PARTS), MAX_PARTS)
