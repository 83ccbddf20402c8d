"""Test that tables stay consistent across failures, retries and new sessions."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparison import values
from tests.rows import local_path
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.storage import catalog
from tillhouse.storage.catalog import TableSpec
from tillhouse.storage.files import Files, Journal
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import materialize, staged
from tillhouse.storage.tables import ConstraintViolationError
from tillhouse.streaming.sinks import append_stream

NUMBERS = TableSpec("silver", "numbers", "It's a \\ test")
MANAGED = TableSpec("bronze", "numbers", "Owned by the catalog", managed=True)


@pytest.fixture
def table(lake):
    return lake.table(NUMBERS)


def with_parity(df):
    return df.withColumn("parity", F.col("id") % 2)


def test_table_can_be_replaced_from_itself_and_readers_keep_their_snapshot(
    spark, table
):
    table.replace(spark.range(3))
    snapshot_df = table.read()
    assert table.replace(table.read().filter("id > 0")) == 2
    assert values(spark.table(table.name), "id") == [1, 2]
    assert values(snapshot_df, "id") == [0, 1, 2]


def test_replace_can_change_schema_and_partitioning(spark, table):
    table.append(spark.range(3))
    original_location = local_path(table.require().location)
    table.replace(with_parity(spark.range(2)), ["parity"])
    assert values(spark.table(table.name), "id", "parity") == [(0, 0), (1, 1)]
    table.replace(spark.range(1).select(F.lit("a").alias("name"), "id"))
    assert spark.table(table.name).columns == ["name", "id"]
    assert any(original_location.rglob("*.parquet"))


def test_superseded_folders_lists_only_previous_locations(spark, table):
    table.replace(spark.range(1))
    original_location = table.require().location
    table.replace_keeping(spark.range(2), F.col("id") > 0, ["id"])
    assert table.superseded_folders() == [original_location]


@pytest.mark.parametrize(
    ("partition_by", "write"),
    [
        ([], lambda table, df: table.replace(df)),
        ([], lambda table, df: table.append_once(df, "next")),
        (
            ["parity"],
            lambda table, df: table.replace_where(df, F.lit(True), ["parity"]),
        ),
    ],
    ids=["replace", "append once", "replace partitions"],
)
def test_failed_write_leaves_table_unchanged(spark, table, partition_by, write):
    table.replace(with_parity(spark.range(3)), partition_by)
    last_task_fails = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("a bad row")
    )
    with pytest.raises(Exception, match="a bad row"):
        write(
            table,
            with_parity(
                spark.range(100, numPartitions=4).withColumn("id", last_task_fails)
            ),
        )
    assert values(table.read(), "id") == [0, 1, 2]


def test_partition_overwrite_is_atomic_when_any_step_fails(
    spark, lake, table, monkeypatch
):
    schema = "id int, part string"
    old_rows = [(1, "moved"), (2, None), (3, "vacated")]
    new_rows = [(4, "moved"), (5, None), (6, "a new/part: 100%")]
    table.replace(create_local_dataframe(spark, old_rows, schema), ["part"])

    def inject_failure(step: int, step_counter: count, func):
        def wrapper(*args, **kwargs):
            if next(step_counter) == step:
                raise OSError("the catalog is away")
            return func(*args, **kwargs)

        return wrapper

    for step in count():
        with monkeypatch.context() as patch:
            step_counter = count()
            patch.setattr(spark, "sql", inject_failure(step, step_counter, spark.sql))
            patch.setattr(
                Journal, "append", inject_failure(step, step_counter, Journal.append)
            )
            try:
                table.replace_where(
                    create_local_dataframe(spark, new_rows, schema),
                    F.lit(True),
                    ["part"],
                )
                break
            except OSError:
                pass
        restarted_lake = Lakehouse(spark, lake.root, f"{lake.namespace}_{step}")
        assert (
            values(spark.table(table.name), "id", "part")
            == values(restarted_lake.read(NUMBERS), "id", "part")
            == old_rows
        )
    assert step == 7
    assert values(spark.table(table.name), "id", "part") == new_rows


def test_reopening_table_does_not_modify_up_to_date_catalog_entry(
    spark, lake, table, monkeypatch
):
    table.replace(with_parity(spark.range(2)), ["parity"])
    table.append(with_parity(spark.range(2, 3)), ["parity"])
    monkeypatch.delattr(catalog, "_repoint")
    assert values(Lakehouse(spark, lake.root, lake.namespace).read(NUMBERS), "id") == [
        0,
        1,
        2,
    ]


def test_append_does_not_restore_rows_from_dropped_partition(spark, table):
    table.append(with_parity(spark.range(2)), ["parity"])
    table.replace_where(with_parity(spark.range(0)), F.col("parity") == 0, ["parity"])
    assert table.append(with_parity(spark.range(2, 4)), ["parity"]) == 2
    assert values(table.read(), "id") == [1, 2, 3]
    superseded = [folder.rsplit("/", 1)[1] for folder in table.superseded_folders()]
    assert superseded and not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


@pytest.mark.parametrize("partition_by", [[], ["parity"]])
def test_constraint_persists_across_replaces_and_sessions_and_applies_to_all_writes(
    spark, lake, table, partition_by
):
    valid_df = with_parity(spark.range(1, 3))
    invalid_df = with_parity(spark.range(4).withColumn("id", F.nullif("id", F.lit(3))))
    table.replace(invalid_df, partition_by)
    with pytest.raises(ConstraintViolationError, match="2 rows violate positive"):
        table.add_constraint("positive", "id > 0")
    table.replace(valid_df, partition_by)
    table.add_constraint("positive", "id > 0")
    table.replace_keeping(
        invalid_df,
        F.col("id") > 0,
        ["id"] if partition_by else invalid_df.columns,
        partition_by,
    )

    reopened_table = Lakehouse(spark, lake.root, f"{lake.namespace}_again").table(
        NUMBERS
    )
    writes = [reopened_table.append, reopened_table.replace]
    writes.append(
        lambda df, partition_cols: reopened_table.replace_keeping(
            df, F.lit(True), ["id"], partition_cols
        )
    )
    if partition_by:
        writes.append(
            lambda df, partition_cols: reopened_table.replace_where(
                df, F.lit(True), partition_cols
            )
        )
    for write in writes:
        with pytest.raises(ConstraintViolationError, match="2 rows violate positive"):
            write(invalid_df, partition_by)
    assert values(reopened_table.read(), "id") == [1, 2]


def test_constraint_is_enforced_on_streaming_writes(spark, lake, table):
    lake.table(MANAGED).append(spark.range(2))
    table.ensure(spark.range(0).schema)
    table.add_constraint("positive", "id > 0")
    with pytest.raises(Exception, match="positive"):
        append_stream(lake.table(MANAGED).read_stream(), table)
    assert table.read().isEmpty()


def test_journal_finds_latest_record_without_listing_files(lake, monkeypatch):
    monkeypatch.delattr(Files, "_matches")
    writer = lake.journal("counter")
    reader = lake.journal("counter")
    for number in range(20):
        writer.append({"number": number})
        assert reader.latest() == lake.journal("counter").latest() == {"number": number}


def test_task_retries_do_not_duplicate_rows_or_counts(spark, table):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    assert (
        table.replace(
            spark.range(100, numPartitions=2).mapInArrow(
                fail_on_first_attempt, "id bigint"
            )
        )
        == 100
    )
    assert values(table.read(), "id") == list(range(100))


def test_append_once_is_idempotent_and_allows_new_columns(spark, table):
    assert table.append_once(spark.range(1), "first")
    assert table.append_once(
        spark.range(1, 2).withColumn("note", F.lit("new")), "second"
    )
    assert not table.append_once(spark.range(5), "first")
    assert values(table.read(), "id", "note") == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="other types"):
        table.append(spark.range(1).withColumn("note", F.lit(1)))


def test_replace_where_overwrites_or_clears_only_matching_partitions(spark, table):
    schema = "id int, part string"
    table.replace(
        create_local_dataframe(
            spark, [(1, "kept"), (2, "it's"), (3, None), (4, "new")], schema
        ),
        ["part"],
    )
    unchanged_files = [
        path for path in table.read().inputFiles() if "part=kept" in path
    ]
    updates_df = create_local_dataframe(spark, [(5, "new"), (6, "kept")], schema)
    assert (
        table.replace_where(updates_df, ~F.col("part").eqNullSafe("kept"), ["part"])
        == 1
    )
    assert values(table.read(), "id", "part") == [(1, "kept"), (5, "new")]
    assert set(unchanged_files) < set(table.read().inputFiles())


def test_replace_keeping_returns_rows_with_false_or_null_condition(spark, table):
    split = table.replace_keeping(spark.range(4), F.nullif("id", F.lit(3)) > 0, ["id"])
    assert (split.kept, split.left_out) == (2, 2)
    assert (values(table.read(), "id"), values(split.rest, "id")) == ([1, 2], [0, 3])


def test_reader_in_another_namespace_discovers_table_and_sees_changes(
    spark, lake, table
):
    table.replace(spark.range(1))
    reader = Lakehouse(spark, lake.root, f"{lake.namespace}_reader")
    assert values(reader.sql("SELECT id FROM {numbers}", numbers=NUMBERS), "id") == [0]
    table.replace(with_parity(spark.range(2)), ["parity"])
    assert values(reader.read(NUMBERS), "id", "parity") == [(0, 0), (1, 1)]
    table.append(
        spark.range(2, 3).withColumn("parity", F.lit(9).cast("bigint")), ["parity"]
    )
    assert values(reader.read(NUMBERS), "id") == [0, 1, 2]
    entry = catalog.describe(spark, reader.table(NUMBERS).name)
    assert (entry["comment"], entry["table_properties"]["quality"]) == (
        NUMBERS.comment,
        "silver",
    )


def test_managed_table_stays_managed_and_cannot_be_replaced(spark, lake):
    lake.table(MANAGED).append_once(spark.range(2), "first")
    reopened_table = Lakehouse(spark, lake.root, f"{lake.namespace}_again").table(
        MANAGED
    )
    assert reopened_table.read().count() == 2
    reopened_table.reset()
    assert (reopened_table.read().columns, reopened_table.read().count()) == (["id"], 0)
    assert catalog.describe(spark, reopened_table.name)["type"] == "MANAGED"
    with pytest.raises(ValueError, match="managed"):
        reopened_table.replace(spark.range(1))


def test_two_lakehouses_cannot_share_a_namespace(spark, lake, table, tmp_path):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="another namespace"):
        Lakehouse(spark, str(tmp_path / "other"), lake.namespace).table(
            NUMBERS
        ).replace(spark.range(5))
    assert spark.table(table.name).count() == 1


@pytest.mark.parametrize(
    ("folder", "namespace"), [("lake[1]", "plain"), ("lake", "not plain")]
)
def test_rejects_names_unsupported_by_catalog(spark, tmp_path, folder, namespace):
    with pytest.raises(ValueError):
        Lakehouse(spark, str(tmp_path / folder), namespace)


def test_missing_table_error_includes_table_name(table):
    with pytest.raises(LookupError, match="numbers"):
        table.read()


def test_intermediate_results_are_stored_in_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark, spark.range(3)) as staged_df:
        files = [local_path(path) for path in staged_df.inputFiles()]
        assert staged_df.count() == 3
    assert not any(file.exists() for file in files)
