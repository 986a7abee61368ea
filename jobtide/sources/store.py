"""Tables with atomic commits and snapshot isolation for readers.

Overwriting a directory deletes the old rows before the new ones exist. Instead, each write goes to
its own directory, and a journal entry then records which directories make up the table. Failed
writes are never committed, and active readers keep their original snapshot. Each table supports one
writer at a time. Nothing is deleted: ``unused_folders`` lists what a retention job may remove.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.schemas import Schema, text_columns
from jobtide.sources.filesystem import FileSystem
from jobtide.sources.formats import FileFormat, parquet_format
from jobtide.sources.journal import Journal
from jobtide.sources.landing import list_partition_dates
from jobtide.sources.literals import literal_rows, empty_dataframe

TARGET_FILE_BYTES = 128 * 2**20

# Maximum number of active write directories per table or date partition after ``tidy``.
MAX_WRITES = 16

Fold = Callable[[DataFrame], DataFrame]
"""Reduces a subset of a table's rows to a smaller, equivalent set during compaction."""


class UnpublishedDayError(LookupError):
    """Raised when a requested date partition has not been published."""


class _JournaledTable:
    """Base class for tables whose journal maps keys to active write directories."""

    def __init__(self, spark: SparkSession, path: str, file_format: FileFormat):
        self.spark = spark
        self.path = path
        self.format = file_format
        self._files = FileSystem(spark, path)
        self._journal = Journal(spark, f"{path}/_published")

    def exists(self) -> bool:
        """Return whether anything is currently published."""
        return bool(self._journal.read())

    def unused_folders(self) -> list[str]:
        """List unreferenced write directories: superseded, failed or still in progress."""
        active_writes = set(self._writes_in_use())
        writes = (
            name for name in self._files.names(self.path) if name.startswith("write=")
        )
        return [
            f"{self.path}/{write}" for write in writes if write not in active_writes
        ]

    def _writes_in_use(self) -> list[str]:
        return [write for writes in self._journal.read().values() for write in writes]

    def _write(self, rows: DataFrame, partition_columns: Sequence[str] = ()) -> str:
        # The "w" prefix stops partition type inference from parsing an id like 1e99 as a number.
        write = f"write=w{uuid.uuid4().hex}"
        self.format.write(rows, f"{self.path}/{write}", partition_columns)
        return write

    def _settled(self, directories: list[str]) -> int:
        """Return how many of the oldest directories to exclude from compaction.

        A directory is skipped while it is larger than all later ones combined. Rewritten rows thus
        move to a directory twice the size, which limits write amplification.
        """
        if len(directories) <= MAX_WRITES:
            return len(directories)
        sizes = [
            sum(self._files.data_files(directory).values()) for directory in directories
        ]
        candidate_indices = (
            i
            for i, size in enumerate(sizes[: MAX_WRITES - 1])
            if size <= sum(sizes[i + 1 :])
        )
        return next(candidate_indices, MAX_WRITES - 1)


class StoredTable(_JournaledTable):
    """An unpartitioned table that supports overwrite and append."""

    def read(self) -> DataFrame:
        """Read the published rows, or an empty DataFrame if the table was never written."""
        return self._read(self._writes_in_use())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table. ``rows`` may be derived from its current contents."""
        self._journal.update({"rows": [self._write(rows)]})

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        write = self._write(rows)
        self._journal.update({"rows": [*self._writes_in_use(), write]})

    def tidy(self, reduce_fn: Fold) -> None:
        """Compact the latest writes into one if the table has more than ``MAX_WRITES``."""
        writes = self._writes_in_use()
        num_kept = self._settled([f"{self.path}/{write}" for write in writes])
        if to_compact := writes[num_kept:]:
            compacted_write = self._write(reduce_fn(self._read(to_compact)))
            self._journal.update({"rows": [*writes[:num_kept], compacted_write]})

    def _read(self, writes: list[str]) -> DataFrame:
        if not writes:
            return empty_dataframe(self.spark, self.format.schema)
        write_dirs = [f"{self.path}/{write}" for write in writes]
        return self.format.read(self.spark, write_dirs).select(*self.format.schema)


class DatedTable(_JournaledTable):
    """A date-partitioned table whose partitions are published atomically.

    An empty published partition is distinct from an unpublished one. ``split_by`` subpartitions
    each date by a string column, so filters on that column benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat,
        *,
        day_column: str = "run_date",
        split_by: str | None = None,
    ):
        super().__init__(spark, path, file_format)
        self.day_column = day_column
        self._split = text_columns(split_by) if split_by else {}

    def days(self) -> list[date]:
        """Return the published partition dates in ascending order."""
        return sorted(map(date.fromisoformat, self._journal.read()))

    def read(
        self, days: Iterable[date] | None = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read the published partitions for the given dates (all dates by default)."""
        published = self._journal.read()
        requested = sorted(published if days is None else {str(day) for day in days})
        missing = [day for day in requested if day not in published]
        if missing and not missing_ok:
            raise UnpublishedDayError(
                f"{self.path} has not published {', '.join(missing)}"
            )
        return self._read({day: published.get(day, []) for day in requested})

    def current_day(self, as_of: date = date.max) -> date | None:
        """Return the latest published date on or before ``as_of``, or None."""
        return max((day for day in self.days() if day <= as_of), default=None)

    def current(self) -> DataFrame:
        """Read the latest published partition, with no fallback to an older one if it is empty."""
        day = self.current_day()
        return self.read([day] if day else [])

    def files(self, day: date) -> dict[str, int]:
        """Return file sizes by path for a date partition."""
        partition_dirs = self._folders(str(day), self._journal.read().get(str(day), []))
        return {
            path: size
            for partition_dir in partition_dirs
            for path, size in self._files.data_files(partition_dir).items()
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced writes, plus overwritten or dropped partitions within active writes."""
        published = self._journal.read()
        return super().unused_folders() + [
            f"{self.path}/{write}/{self.day_column}={day}"
            for write in sorted(set(self._writes_in_use()))
            for day in list_partition_dates(
                self._files, f"{self.path}/{write}", self.day_column
            )
            if write not in published.get(str(day), [])
        ]

    def replace(self, rows: DataFrame, days: Sequence[date]) -> None:
        """Atomically overwrite the given date partitions, leaving the others unchanged."""
        self._publish(self.of_days(rows, days), {str(day): [] for day in days})

    def append(self, rows: DataFrame, days: Iterable[date] = ()) -> None:
        """Append rows to their partitions. Dates in ``days`` are published even if empty."""
        published = self._journal.read()
        self._publish(rows, {str(day): [] for day in days if str(day) not in published})

    def append_missing(self, rows: DataFrame, days: Sequence[date]) -> None:
        """Append rows not yet stored for ``days`` (EXCEPT ALL), keeping existing files intact."""
        rows = self.of_days(rows, days)
        if existing_days := sorted(set(days) & set(self.days())):
            existing_df = self.read(existing_days)
            rows = rows.select(
                *(F.col(name).cast(dtype) for name, dtype in existing_df.dtypes)
            )
            new_partitions_df = self.of_days(rows, set(days) - set(existing_days))
            rows = (
                self.of_days(rows, existing_days)
                .exceptAll(existing_df)
                .union(new_partitions_df)
            )
        self.append(rows, days)

    def drop(self, days: Iterable[date]) -> None:
        """Drop the given date partitions, leaving their directories unreferenced."""
        if existing_days := set(days) & set(self.days()):
            self._journal.update(dict.fromkeys(map(str, existing_days)))

    def tidy(self, days: Iterable[date]) -> None:
        """Compact the latest writes of each given partition that has more than ``MAX_WRITES``."""
        published = self._journal.read()
        kept = {}
        to_compact = {}
        for day in published.keys() & set(map(str, days)):
            writes = published[day]
            if (num_kept := self._settled(self._folders(day, writes))) < len(writes):
                kept[day], to_compact[day] = writes[:num_kept], writes[num_kept:]
        if to_compact:
            self._publish(
                self._read(to_compact).hint("rebalance", self.day_column), kept
            )

    def compact(
        self, days: Iterable[date], file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact partitions into files of about ``file_bytes`` if that at least halves the count.

        With ``split_by``, the whole date is rewritten if any of its subpartitions qualifies, and
        no subpartition's file count increases.
        """
        task_counts: dict[tuple, int] = {}
        for day in days:
            partitions = self._file_sizes(day)
            target_counts = {
                key: math.ceil(sum(sizes) / file_bytes)
                for key, sizes in partitions.items()
            }
            if any(
                len(partitions[key]) >= 2 * target_counts[key] for key in partitions
            ):
                task_counts |= {
                    key: min(len(partitions[key]), target_counts[key])
                    for key in partitions
                }
        if not task_counts:
            return
        days_to_compact = sorted({day for day, *_ in task_counts})
        partition_schema = {self.day_column: "date"} | self._split
        task_offsets = accumulate(task_counts.values(), initial=0)
        task_ranges = (
            (*key, next(task_offsets), count) for key, count in task_counts.items()
        )
        task_ranges_df = literal_rows(
            self.spark,
            partition_schema | {"first_writer": "int", "writers": "int"},
            task_ranges,
        )
        df = self.read(days_to_compact)
        task_id = F.col("first_writer") + F.pmod(F.hash(*df.columns), F.col("writers"))
        df = df.join(F.broadcast(task_ranges_df), list(partition_schema))
        self.replace(
            df.repartitionById(sum(task_counts.values()), task_id), days_to_compact
        )
        # Compacted files compress better, so another pass may reduce the file count further.
        self.compact(days_to_compact, file_bytes)

    def of_days(self, rows: DataFrame, days: Iterable[date]) -> DataFrame:
        """Filter rows to the given dates."""
        # Cast from strings because PySpark cannot pass a date before the year 1000.
        date_literals = [F.lit(str(day)).cast("date") for day in days]
        return rows.filter(F.col(self.day_column).isin(date_literals))

    def unseen(
        self, rows: DataFrame, key: Sequence[str], days: Iterable[date]
    ) -> DataFrame:
        """Deduplicate rows by date and key, and drop those already stored for ``days``."""
        key = [self.day_column, *key]
        existing_df = self.read(days, missing_ok=True).hint("merge")
        return rows.dropDuplicates(key).join(existing_df, key, "left_anti")

    def _file_sizes(self, day: date) -> dict[tuple, list[int]]:
        """Group file sizes by partition key: the date and, if set, the ``split_by`` value."""
        partitions: dict[tuple, list[int]] = {}
        for path, size in self.files(day).items():
            value = unquote(path.split("/")[-2].partition("=")[2])
            partitions.setdefault((day, value) if self._split else (day,), []).append(
                size
            )
        return partitions

    def _folders(self, day: str, writes: list[str]) -> list[str]:
        return [f"{self.path}/{write}/{self.day_column}={day}" for write in writes]

    def _read(self, writes_by_day: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            path for item in writes_by_day.items() for path in self._folders(*item)
        ]
        date_schema = {self.day_column: "date"}
        schema = {**date_schema, **self.format.schema, **self._split}
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = self.format.read(
            self.spark, paths, date_schema | self._split, basePath=self.path
        )
        return df.select(*schema)

    def _publish(self, rows: DataFrame, kept: Mapping[str, list[str]]) -> None:
        """Write and commit rows. Dates in ``kept`` retain only the earlier writes listed there."""
        write = self._write(rows, [self.day_column, *self._split])
        written_days = map(
            str,
            list_partition_dates(self._files, f"{self.path}/{write}", self.day_column),
        )
        previous = self._journal.read() | kept
        self._journal.update(
            kept | {day: [*previous.get(day, []), write] for day in written_days}
        )


class KeyedTable(DatedTable):
    """A merge-on-read table with one row per date and key. Upserts write only the incoming rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Iterable[str],
        *,
        day_column: str = "run_date",
    ):
        versioned_format = parquet_format({**schema, "version": "bigint"})
        super().__init__(spark, path, versioned_format, day_column=day_column)
        self.key = [day_column, *key]

    def read(
        self, days: Iterable[date] | None = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read the latest row for each date and key."""
        return super().read(days, missing_ok=missing_ok).drop("version")

    def _read(self, writes_by_day: Mapping[str, list[str]]) -> DataFrame:
        df = super()._read(writes_by_day)
        latest_row = F.max_by(F.struct(*df.columns), "version").alias("newest")
        return df.groupBy(self.key).agg(latest_row).select("newest.*")

    def _publish(self, rows: DataFrame, kept: Mapping[str, list[str]]) -> None:
        version = F.lit(self._journal.version()).cast("bigint")
        super()._publish(rows.withColumn("version", version), kept)
