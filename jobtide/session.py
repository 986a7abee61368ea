"""Spark session setup, shared working folders and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings do not affect results; every function also works with a caller-provided session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A daily load writes to three partitions; concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

T = TypeVar("T")

_scoped_temp_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and the master from spark-submit."""
    options = RECOMMENDED_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_working_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, kept until application exit by default."""
    folder = _scoped_temp_folder.get() or _get_working_folder(
        spark, _get_shared_folder(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scoped_working_paths(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the working paths that this thread allocated inside the block."""
    parent = _get_working_folder(spark, _get_shared_folder(spark))
    with FileSystem(spark, parent).passing_folder(parent) as folder:
        token = _scoped_temp_folder.set(folder)
        try:
            yield
        finally:
            _scoped_temp_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    spark = df.sparkSession
    path = new_working_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently, waiting for all to finish before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@cache
def _get_working_folder(spark: SparkSession, shared_folder: str) -> str:
    return FileSystem(spark, shared_folder).temporary_folder(shared_folder, "jobtide")
