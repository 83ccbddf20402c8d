"""Test that query plans scale to large, skewed inputs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, run_sql, values
from tests.rows import TODAY, land_file
from tillhouse.jobs import incremental
from tillhouse.operators import layout, numbering, validity
from tillhouse.plans import decoding, kpis, stock, stores, vendors
from tillhouse.plans.chain import SalesPipeline
from tillhouse.queries import analytics_sql, cleaning, monitoring
from tillhouse.queries.replay import valid_orders
from tillhouse.sources import delimited
from tillhouse.sources.archive import Archive
from tillhouse.sources.landing import read_lines


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def build_sales_pipeline(archive):
    return SalesPipeline.from_raw(
        archive.read("vendas_feed"), archive.read("clima_feed"), TODAY
    )


@pytest.fixture
def archive(spark, odd_archive):
    return Archive(spark, odd_archive)


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame where half the rows share one key. AQE coalescing is disabled to mimic large partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 2 == 0, 50).otherwise(F.col("id") % 100)
    return spark.range(8000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize(
    ("build", "key"),
    [
        (lambda archive: build_sales_pipeline(archive).daily_kpis, "pedido_id"),
        (
            lambda archive: vendors.validate_latest_reports(
                archive.read("receita_feed")
            ),
            "vendor_id",
        ),
        (
            lambda archive: stores.deduplicate_events(
                decoding.parse_store_events(archive.read("estoque_log"))
            ),
            "evento_id",
        ),
    ],
    ids=["orders", "vendor reports", "store events"],
)
def test_deduplicates_before_shuffle_without_python_or_single_task_stages(
    archive, build, key
):
    plan = get_query_plan(build(archive))
    assert re.search(rf"{key}#.*row_number\(\), 1, Partial", plan)
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_log_payload_is_parsed_once(archive):
    assert (
        get_query_plan(
            decoding.parse_and_validate_store_events(archive.read("estoque_log"))
        ).count("from_json")
        == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, archive):
    assert "ReadSchema: struct<regiao:string>" in get_query_plan(
        monitoring.region_spellings(spark, archive.folder)
    )
    delays_df = stock.compute_delay_quantiles(
        stock.cast_events(archive.read("estoque_feed"))
    )
    assert (
        "ReadSchema: struct<event_time:string,ingest_ts:timestamp>"
        in get_query_plan(delays_df)
    )
    assert "GreaterThan(ingest_ts" in get_query_plan(
        archive.read("vendas_feed").filter(incremental.loaded_after(10**15))
    )


def test_distinct_kpis_do_not_expand_rows(archive):
    assert "Expand" not in get_query_plan(
        kpis.compute_daily_distinct_kpis(build_sales_pipeline(archive).fact)
    )


def test_sales_pipeline_runs_without_broadcast_joins(archive, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    daily_kpis_df = build_sales_pipeline(archive).daily_kpis
    assert_same_table(
        daily_kpis_df.toArrow(), run_sql(archive.folder, analytics_sql.DAILY_KPIS)
    )
    assert "Broadcast" not in get_query_plan(daily_kpis_df)


@pytest.mark.parametrize(
    ("query", "reduction"),
    [
        (cleaning.sales_latest_per_order, "Aggregate"),
        (partial(valid_orders, today=TODAY), "WindowGroupLimit"),
    ],
    ids=["order history", "valid orders"],
)
def test_orders_are_reduced_before_every_shuffle_even_on_small_input(
    spark, archive, query, reduction
):
    exchange_children = re.findall(
        r"Exchange \(\d+\)\n\W*(\w+)", get_query_plan(query(spark, archive.folder))
    )
    assert exchange_children and all(reduction in node for node in exchange_children)


def test_headers_are_found_without_sorting_lines(spark, lake):
    lines_df = read_lines(spark, land_file(lake, "vendas", "a.csv", "pedido_id\nA"))
    pre_shuffle_plan = (
        get_query_plan(delimited.get_header_positions(lines_df))
        .split("\n\n")[0]
        .rsplit("Exchange", 1)[1]
    )
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_skewed_table_partition_is_split_across_tasks(skewed, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    rebalanced_df = layout.rebalance_by_partition(skewed, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        len(
            {
                task
                for _, key, task in values(rebalanced_df, "id", "key", "task")
                if key == 50
            }
        )
        > 2
    )


def test_clustering_spreads_hot_key_across_adjacent_files(skewed):
    clustered_df = layout.cluster_by_range(skewed, ["key"], files=8).withColumn(
        "file", F.spark_partition_id()
    )
    file_stats = (
        clustered_df.groupBy("file")
        .agg(F.min("key"), F.max("key"), F.count("*"))
        .orderBy("file")
        .collect()
    )
    assert max(row_count for *_, row_count in file_stats) < 2000
    assert all(
        file[2] <= next_file[1] for file, next_file in zip(file_stats, file_stats[1:])
    )


def test_row_numbers_are_consecutive_across_range_partitions(skewed):
    numbered_rows = values(
        numbering.number_rows(skewed, ["key", "id"], "number"), "key", "id", "number"
    )
    assert [number for *_, number in numbered_rows] == list(range(1, 8001))


def test_periods_are_merged_with_one_sort_and_no_aggregation(spark):
    periods = [
        (1, 2, 0.0),
        (2, 3, -0.0),
        (3, 4, 0.0),
        (5, 6, 0.0),
        (6, 7, None),
        (7, None, None),
    ]
    df = spark.createDataFrame(
        periods, "valido_de int, valido_ate int, value double"
    ).withColumn("key", F.lit("A"))
    merged_df = validity.merge_adjacent_periods(df, ["key"])
    assert values(merged_df, "valido_de", "valido_ate", "value") == [
        (1, 4, 0.0),
        (5, 6, 0.0),
        (6, None, None),
    ]
    assert (
        "Aggregate" not in get_query_plan(merged_df)
        and get_query_plan(merged_df).count("Sort (") == 1
    )
