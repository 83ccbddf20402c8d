"""Store intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Files, escape_glob_path


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    return Files(spark, checkpoint_folder).make_temporary_folder(checkpoint_folder)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to avoid recomputation and truncate its lineage.

    Unlike a checkpoint, Parquet supports column pruning, and its size statistics let
    Spark choose a broadcast join before any shuffle runs.
    """
    return _round_trip_parquet(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession)
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so that long-running streams don't accumulate them.

    The data is read back with ``spark`` because a stateful stream's own session has adaptive query execution disabled.
    """
    checkpoint_folder = get_checkpoint_folder(spark)
    with Files(spark, checkpoint_folder).temporary_folder(checkpoint_folder) as folder:
        yield _round_trip_parquet(spark, rows, folder)


def _round_trip_parquet(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(escape_glob_path(f"{folder}/rows"))
