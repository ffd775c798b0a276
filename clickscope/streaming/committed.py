"""Exactly-once outputs of ``foreachBatch`` writers.

A micro-batch may be replayed after a failure. Each attempt is written to a hidden
folder, and renaming it to the batch's own folder is the commit: a replay finds the
folder in place and leaves it. Readers, streams among them, see finished batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.sources import folders


class CommittedOutput:
    """An output folder filled batch by batch, each batch exactly once."""

    def __init__(self, root: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()):
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.partition_by = partition_by

    def batch_path(self, batch: int | str) -> str:
        return f"{self.root}/batch-{batch:012d}" if isinstance(batch, int) else f"{self.root}/batch-{batch}"

    def write(self, spark: SparkSession, batch: int | str, df: DataFrame) -> None:
        """Run one batch and commit it, unless an earlier attempt did."""
        path = self.batch_path(batch)
        if folders.exists(spark, path):
            return
        staged = folders.staging_path(path)
        writer = df.write.format(self.fmt)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(staged)
        folders.move(spark, staged, path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All finished batches."""
        if not any(name.startswith("batch-") for name in folders.names_in(spark, self.root)):
            return spark.createDataFrame([], schema)
        return spark.read.format(self.fmt).schema(schema).load(f"{self.root}/batch-*")
