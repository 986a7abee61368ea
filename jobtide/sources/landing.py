"""Landing directories for files delivered by the collectors."""

import hashlib
import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from jobtide.schemas import to_ddl
from jobtide.sources.filesystem import FileSystem
from jobtide.sources.formats import FileFormat
from jobtide.sources.line_ends import CRLF, LF, read_crlf
from jobtide.sources.literals import empty_dataframe

_PARTITION_SCHEMA = {"run_date": "date"}

# Opening a file on remote storage is slow, and a large partition has many files.
_MAX_CONCURRENT_FILES = 16


def list_partition_dates(
    fs: FileSystem, path: str, column: str = "run_date"
) -> list[date]:
    """Return the sorted dates of the ``<column>=<date>`` partitions under a path."""
    prefix = f"{column}="
    names = (name for name in fs.names(path) if name.startswith(prefix))
    return [date.fromisoformat(name.removeprefix(prefix)) for name in names]


class LandingFolder:
    """A landing directory with files of a single format, partitioned by ``run_date``.

    Any visible file is treated as complete, so producers write to a name that starts with a dot or
    an underscore and rename the file when they finish.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: FileFormat):
        self.spark = spark
        self.path = path
        self.format = file_format
        self._files = FileSystem(spark, path)

    def days(self) -> list[date]:
        """Return the dates of the existing partitions."""
        return list_partition_dates(self._files, self.path)

    def files(self, days: Iterable[date] | None = None) -> dict[str, int]:
        """Return file sizes by path for the given dates (all dates by default)."""
        return {
            path: size
            for partition_dir in self._folders(days)
            for path, size in self._files.data_files(partition_dir).items()
        }

    def stamp(self, day: date) -> str:
        """Hash a partition's file paths and sizes, so that new files can be detected."""
        files = self._files.data_files(f"{self.path}/run_date={day}")
        listing = sorted(
            (path.removeprefix(self.path), size) for path, size in files.items()
        )
        return hashlib.sha256(json.dumps(listing).encode()).hexdigest()[:32]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default) without listing files in other partitions.

        Each CSV file's line separator is detected from its trailing bytes.
        """
        df = empty_dataframe(self.spark, {**_PARTITION_SCHEMA, **self.format.schema})
        if self.format.source != "csv":
            partition_dirs = self._folders(days)
            return (
                self._read(partition_dirs).select(df.columns) if partition_dirs else df
            )
        paths_by_sep = self._by_line_end(days)
        if paths_by_sep[LF]:
            df = df.unionByName(self._read(paths_by_sep[LF], LF))
        if paths_by_sep[CRLF]:
            columns = list(self.format.schema)
            quote = self.format.options["quote"]
            df = df.unionByName(
                read_crlf(self._read, paths_by_sep[CRLF], columns, quote)
            )
        return df

    def append(self, df: DataFrame) -> None:
        """Append rows as new files in their ``run_date`` partitions."""
        self.format.write(df, self.path, list(_PARTITION_SCHEMA))

    def watch(self, files_per_batch: int = 10_000) -> DataFrame:
        """Read as a stream, oldest file first, splitting any backlog across micro-batches.

        The stream reads all CSV files with the format's line separator, so this raises
        ``ValueError`` if an existing file uses a different one.
        """
        self._files.make_folder(self.path)
        if self.format.source == "csv":
            for line_sep, paths in self._by_line_end().items():
                if paths and line_sep != self.format.options["lineSep"]:
                    raise ValueError(f"the records of {paths[0]} end with {line_sep!r}")
        return self.spark.readStream.load(
            self.path,
            self.format.source,
            to_ddl({**self.format.schema, **_PARTITION_SCHEMA}),
            maxFilesPerTrigger=files_per_batch,
            **self.format.options,
        )

    def _folders(self, days: Iterable[date] | None) -> list[str]:
        selected_days = (
            self.days() if days is None else sorted(set(days) & set(self.days()))
        )
        return [f"{self.path}/run_date={day}" for day in selected_days]

    def _read(self, paths: list[str], line_sep: str | None = None) -> DataFrame:
        file_format = (
            self.format.with_options(lineSep=line_sep) if line_sep else self.format
        )
        return file_format.read(
            self.spark, paths, _PARTITION_SCHEMA, basePath=self.path
        )

    def _by_line_end(self, days: Iterable[date] | None = None) -> dict[str, list[str]]:
        """Group files by trailing line separator, defaulting to the format's if there is none."""
        sizes = self.files(days)
        offsets = (max(size - len(CRLF), 0) for size in sizes.values())
        with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
            tails = list(pool.map(self._files.read_from, sizes, offsets))
        paths_by_sep: dict[str, list[str]] = {CRLF: [], LF: []}
        for path, tail in zip(sizes, tails, strict=True):
            detected = (
                line_sep
                for line_sep in paths_by_sep
                if tail.endswith(line_sep.encode())
            )
            paths_by_sep[next(detected, self.format.options["lineSep"])].append(path)
        return paths_by_sep
