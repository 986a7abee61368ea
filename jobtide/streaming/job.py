"""Base classes and helpers for the streaming jobs.

Files may arrive days late and none may be dropped, so no watermark could safely evict state, and a
state store would grow with every record. Instead, these jobs deduplicate against date-partitioned
tables. Each micro-batch reads only the key columns of the affected partitions and appends the new
rows, so its cost does not grow with the history, and replaying it after a crash is idempotent.
Aggregates are rewritten only for the keys in the batch, and each partition's small appends are
compacted as they accumulate.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtide.operators.days import collect_days
from jobtide.operators.joins import join_lookup
from jobtide.session import scoped_working_paths
from jobtide.sources.store import DatedTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under one directory."""

    def __init__(self, stream_df: DataFrame, base_dir: str):
        self.spark = stream_df.sparkSession
        self.arrivals = stream_df
        self.folder = base_dir

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Without a trigger interval, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer().option("checkpointLocation", f"{self.folder}/progress")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run."""
        self.start().awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""


class DailyMergeJob(StreamJob):
    """A streaming job that merges each micro-batch into date-partitioned tables."""

    day_column = "run_date"

    def __init__(self, stream_df: DataFrame, base_dir: str):
        super().__init__(stream_df, base_dir)
        self._appended_to: list[DatedTable] = []

    def merge(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of ``arrivals``. This operation is idempotent."""
        batch_df.persist()
        try:
            if days := collect_days(batch_df, self.day_column):
                with scoped_working_paths(self.spark):
                    self._merge_days(batch_df, days)
                for table in self._appended_to:
                    table.tidy(days)
        finally:
            batch_df.unpersist()

    @abstractmethod
    def _merge_days(self, batch_df: DataFrame, days: list[date]) -> None:
        """Update the date partitions affected by the batch."""

    def _writer(self) -> DataStreamWriter:
        return self.arrivals.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        )


def touched(
    stored_df: DataFrame, batch_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch, using a null-safe semi join."""
    batch_keys_df = batch_df.select(F.struct(*key_columns).alias("touched")).distinct()
    keyed_df = stored_df.withColumn("touched", F.struct(*key_columns))
    return join_lookup(keyed_df, batch_keys_df, ["touched"], "left_semi").drop(
        "touched"
    )
