"""Write files with custom names from the executors, since Spark's built-in writers can't set file names."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.layout import rebalance_by_partition
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage.files import Files, escape_glob_path
from tillhouse.storage.scratch import create_scratch_folder

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_files(files: DataFrame, folder: str) -> int:
    """Write one file per (``name``, ``text``) row to a folder and return the file count.

    If the optional ``parts`` column points to a Spark output folder, its part files are appended after
    the text. Each file is staged under a hidden name and then renamed, overwriting any existing file,
    so readers never see a partial file and task retries are idempotent.
    """
    storage = Files(files.sparkSession, folder)
    folder = storage.qualified(folder)
    storage.make_folder(folder)

    # Self-contained, so that executors don't need this package installed.
    def write_batches(batches):
        import shutil
        import uuid

        import pyarrow as pa
        from pyarrow import fs

        def resolve_filesystem(path):
            if path.startswith("file:"):
                return fs.LocalFileSystem(), path.removeprefix("file:")
            return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))

        def copy_parts(parts_folder, output_stream):
            source_fs, path = resolve_filesystem(parts_folder)
            for part in source_fs.get_file_info(fs.FileSelector(path)):
                if part.base_name.startswith("part-"):
                    with source_fs.open_input_stream(
                        part.path, compression=None
                    ) as input_stream:
                        shutil.copyfileobj(input_stream, output_stream, 8 << 20)

        target_fs, base_path = resolve_filesystem(folder)
        for batch in batches:
            for file in batch.to_pylist():
                staging_path = f"{base_path}/.{uuid.uuid4().hex}"
                with target_fs.open_output_stream(
                    staging_path, compression=None
                ) as output_stream:
                    output_stream.write(file["text"].encode())
                    if file.get("parts"):
                        copy_parts(file["parts"], output_stream)
                target_fs.move(staging_path, f"{base_path}/{file['name']}")
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    return (
        files.mapInArrow(write_batches, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )


class ExportResult(NamedTuple):
    """The number of files exported, and whether any record spans multiple lines."""

    files: int
    multi_line: bool


def export_daily_csv(
    df: DataFrame, day_col: Column, columns: Sequence[str], folder: str, prefix: str
) -> ExportResult:
    """Write one CSV file per day, with a header, named ``<prefix><yyyy-MM-dd>.csv``.

    Spark writes part files to shared scratch space in parallel, splitting skewed days across tasks,
    so each day's single writer only has to concatenate them. ``df`` must contain the full export: existing
    files for days with no rows are overwritten with just the header. Other files in the folder are left unchanged.
    """
    spark = df.sparkSession
    parts_folder = f"{create_scratch_folder(spark)}/parts"
    export_df = df.select(
        *columns,
        F.coalesce(day_col.cast("string"), F.lit("undated")).alias("export_day"),
    )
    row_text = F.concat_ws(
        "", *[name for name, data_type in export_df.dtypes if data_type == "string"]
    )
    observation = Observation()
    rebalanced_df = rebalance_by_partition(export_df, ["export_day"]).observe(
        observation,
        F.collect_set("export_day").alias("days"),
        F.count_if(row_text.rlike(r"[\r\n]")).alias("line_breaks"),
    )
    rebalanced_df.write.partitionBy("export_day").options(
        **CSV_DIALECT, compression="none"
    ).csv(parts_folder)
    days_with_rows = set(observation.get["days"])
    existing_files = Files(spark, folder).paths(
        folder, escape_glob_path(prefix) + "{????-??-??,undated}.csv"
    )
    days = days_with_rows | {
        name.removeprefix(prefix).removesuffix(".csv") for name in existing_files
    }
    days_df = create_local_dataframe(
        spark,
        [(day, day in days_with_rows) for day in days],
        "day string, filled boolean",
    )
    file_count = write_files(
        days_df.repartition(spark.sparkContext.defaultParallelism, "day").select(
            F.concat(F.lit(prefix), "day", F.lit(".csv")).alias("name"),
            F.lit(",".join(columns) + "\n").alias("text"),
            F.when(
                F.col("filled"), F.concat(F.lit(f"{parts_folder}/export_day="), "day")
            ).alias("parts"),
        ),
        folder,
    )
    return ExportResult(file_count, observation.get["line_breaks"] > 0)
