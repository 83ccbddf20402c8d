"""SparkSession setup for the CLI and tests, and helpers for running concurrent actions in one session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_STARTUP_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression triples the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_unsorted_writes = Counter()
_counting_writes = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to spark-submit.

    No job depends on these settings: results are the same in any session time zone.
    """
    builder = SparkSession.builder.appName("tillhouse").config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Tune a session for many files and large streaming state.

    These defaults don't affect results and never override values already set on the session.
    """
    sc = spark.sparkContext
    # Cap listing parallelism, or Spark starts one task per micro-batch file and per table partition.
    defaults = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * sc.defaultParallelism
        )
    }
    # Save storage: every layer holds a copy of the sales, and superseded directories are retained.
    defaults["spark.sql.parquet.compression.codec"] = "zstd"
    # A task may sort its entire input, and rows are about 20 times larger in memory than in Parquet.
    defaults["spark.sql.files.maxPartitionBytes"] = "16m"
    # The default 4 MB open cost spreads small files over many tasks and packs large files into the remaining ones.
    defaults["spark.sql.files.openCostInBytes"] = "128k"
    if sc.master.startswith("local"):
        # Without Hadoop's native library, the default manager spawns several processes per local rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _CHECKPOINT_FILE_MANAGER
        )
        # Stateful streams don't coalesce shuffle partitions, so the default would keep 200 state stores on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    else:
        # The default provider keeps state on the JVM heap, which open windows per store or product would exhaust.
        defaults["spark.sql.streaming.stateStore.providerClass"] = (
            ROCKSDB_STATE_STORE_PROVIDER
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def writing_two_folders(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers so tasks can write two partition directories without sorting by partition first.

    A writer limit already set on the session is preserved. Otherwise the setting is reference-counted and unset when
    the last overlapping context exits.
    """
    with _counting_writes:
        owns_setting = (
            spark in _unsorted_writes
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        )
        if owns_setting:
            _unsorted_writes[spark] += 1
            # Spark falls back to sorting as soon as it reaches the limit, so two writers need a limit of 3.
            spark.conf.set(_MAX_FILE_WRITERS_KEY, 3)
    try:
        yield
    finally:
        if owns_setting:
            with _counting_writes:
                _unsorted_writes[spark] -= 1
                if not _unsorted_writes[spark]:
                    del _unsorted_writes[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions finish before the first failure is raised. They inherit the caller's job
    group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
