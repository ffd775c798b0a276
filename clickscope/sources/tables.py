"""Readers for the stored logs, as batch tables or as file streams.

A data folder holds one Parquet table per log, named ``<table>.parquet``. Batch
reads let Catalyst prune columns and push filters into the scan; stream reads
watch the folder for newly appended files of one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope import schemas
from clickscope.sources import event_log, folders


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one stored log as a batch DataFrame."""
    return spark.read.schema(schemas.TABLES[table]).parquet(table_path(data_dir, table))


def read_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def read_behavior_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw log: the ``behavior_lines`` table of a data folder, or a text file or folder itself."""
    if folders.exists(spark, table_path(path, "behavior_lines")):
        return read_table(spark, path, "behavior_lines")
    return event_log.numbered_lines(event_log.scan_lines(spark, path))


def read_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_requests")


def stream_table(spark: SparkSession, source_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch ``source_dir`` for appended Parquet files of one log.

    The folder may hold several logs side by side. A log is every file or folder of
    part files named like it (``<table>.parquet`` or ``<table>-<part>.parquet``). The
    schema is explicit, as a file stream never infers it.
    """
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")
