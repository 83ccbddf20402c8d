"""Test that jobs shuffle, sort and write only the necessary rows. All feeds are synthetic."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, values
from tests.rows import TODAY, make_feed_df, june, land_file, make_sale, weather_report
from tillhouse.jobs import refresh, setup, silver, tables
from tillhouse.operators.dedup import latest_per_key
from tillhouse.queries import maintenance
from tillhouse.sources.landing import read_lines

NUM_ORDERS = 5000


class StageMetrics(NamedTuple):
    shuffled_bytes: int
    shuffled_rows: int
    written_rows: int
    memory: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run the action and return the shuffle writes, output rows and peak execution memory of each stage."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stages = map(
        context.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return [
        StageMetrics(
            stage.shuffleWriteBytes(),
            stage.shuffleWriteRecords(),
            stage.outputRecords(),
            stage.peakExecutionMemory(),
        )
        for stage in stages
    ]


def generate_sales(spark: SparkSession) -> DataFrame:
    """Generate distinct orders, each with a 128-character product name that resists shuffle compression."""
    order_id = F.col("id").cast("string")
    df = spark.range(NUM_ORDERS, numPartitions=2).crossJoin(
        F.broadcast(make_feed_df(spark, "vendas_feed", [make_sale("A")]))
    )
    return df.withColumns(
        {"pedido_id": order_id, "produto": F.sha2(order_id, 512)}
    ).drop("id")


def test_duplicate_prefilter_preserves_results_even_when_saturated(spark, monkeypatch):
    key = F.when(F.col("id") % 7 > 0, F.col("id") % 900)
    df = spark.range(1000).select(key.alias("key"), (F.col("id") % 8).alias("version"))
    for slot_bits in (21, 0):
        monkeypatch.setattr("tillhouse.operators.screening._SLOT_BITS", slot_bits)
        deduplicated_df = latest_per_key(df, ["key"], ["version"], screened=True)
        assert_same_rows(
            deduplicated_df, df.groupBy("key").agg(F.max("version").alias("version"))
        )


def test_initial_refresh_shuffles_sales_only_once(spark, lake):
    weather_df = make_feed_df(spark, "clima_feed", [weather_report()])
    setup.import_history(lake, {tables.RAW_SALES: generate_sales(spark)})
    silver.rebuild_weather(lake, weather_df)
    stages = collect_stage_metrics(
        spark, lambda: refresh.merge_sales(lake, TODAY, "first")
    )
    stages += collect_stage_metrics(
        spark, lambda: refresh.publish_changed_days(lake, "first")
    )
    # One shuffle for hashes, one for orders by day and two for product totals (each order has a distinct product).
    assert sum(stage.shuffled_rows >= NUM_ORDERS for stage in stages) == 4
    assert lake.read(tables.SALES_FACT).count() == NUM_ORDERS


def test_rebuild_shuffles_only_duplicate_orders(spark, lake):
    raw_df = generate_sales(spark).union(
        make_feed_df(
            spark, "vendas_feed", [make_sale("7", quantidade="9", ingest_ts=june(2))]
        )
    )
    stages = collect_stage_metrics(
        spark, lambda: silver.rebuild_sales(lake, raw_df, TODAY)
    )
    assert sum(stage.shuffled_bytes for stage in stages) < 32 * NUM_ORDERS
    assert values(lake.read(tables.SALES), "quantidade") == [2] * (NUM_ORDERS - 1) + [9]


def test_small_files_do_not_skew_scan_partitions(spark, lake):
    table = lake.table(tables.RAW_VENDOR_REPORTS)
    for num_rows, num_files in ((3_000_000, 4), (100, 100)):
        table.append(
            spark.range(num_rows, numPartitions=num_files).select(
                F.xxhash64("id").alias("vendor_id")
            )
        )
    assert (
        max(values(table.read().groupBy(F.spark_partition_id()).count(), "count"))
        <= 1_500_000
    )


def test_unique_vendor_reports_are_not_shuffled(spark, lake):
    report = {"data": TODAY, "regiao": "Sul", "receita": 1.0, "ingest_ts": june(1)}
    vendors_df = generate_sales(spark).selectExpr(
        "bigint(pedido_id) as vendor_id", "produto as source_file"
    )
    raw_df = vendors_df.crossJoin(
        F.broadcast(
            make_feed_df(spark, "receita_feed", [report]).drop(*vendors_df.columns)
        )
    )
    stages = collect_stage_metrics(
        spark, lambda: silver.rebuild_vendor_reports(lake, raw_df)
    )
    assert sum(stage.shuffled_bytes for stage in stages) < 32 * NUM_ORDERS
    assert lake.read(tables.VENDOR_REPORTS).count() == NUM_ORDERS


def test_upsert_too_large_to_broadcast_does_not_shuffle_unaffected_orders(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    loads = (None, 1), (None, 3), ("B", 3)
    sales = [
        make_sale(order_id, data_venda="2026-06-02", ingest_ts=june(day))
        for order_id, day in loads
    ]
    generate_sales(spark).union(
        make_feed_df(spark, "vendas_feed", sales)
    ).write.parquet(str(tmp_path / "vendas_feed.parquet"))

    def run_upsert():
        merged_df = maintenance.silver_sales_upsert(
            spark, str(tmp_path), built_on=june(2).date()
        )
        assert sorted(row.acao for row in merged_df.collect()) == [
            "atualizada",
            "inserida",
            *["mantida"] * NUM_ORDERS,
        ]

    # Both shuffles come from the initial build: one for hashes and one for orders by day.
    assert (
        sum(
            stage.shuffled_rows >= NUM_ORDERS
            for stage in collect_stage_metrics(spark, run_upsert)
        )
        == 2
    )


def test_sales_line_validation_does_not_buffer_valid_rows(spark, lake):
    lake.table(tables.RAW_SALES).append(
        generate_sales(spark).union(
            make_feed_df(spark, "vendas_feed", [make_sale("A", valor="0")])
        )
    )
    stages = collect_stage_metrics(
        spark,
        lambda: silver.rebuild_sales_lines(lake, lake.read(tables.RAW_SALES), TODAY),
    )
    assert {stage.memory for stage in stages if stage.written_rows >= NUM_ORDERS} == {0}
    assert lake.read(tables.SALES_LINES).count() == NUM_ORDERS
    assert values(lake.read(tables.LINE_QUARANTINE), "pedido_id") == ["A"]


def test_retained_and_excluded_rows_are_written_without_sorting(spark, lake):
    table = lake.table(tables.SALES)
    df = spark.range(NUM_ORDERS, numPartitions=2)
    splits = []
    original_conf = spark.conf.getAll
    stages = collect_stage_metrics(
        spark,
        lambda: splits.append(table.replace_keeping(df, F.col("id") % 10 > 0, ["id"])),
    )
    assert {stage.memory for stage in stages if stage.written_rows >= NUM_ORDERS} == {0}
    assert values(table.read(), "id") == [i for i in range(NUM_ORDERS) if i % 10]
    assert values(splits[0].rest, "id") == list(range(0, NUM_ORDERS, 10))
    assert spark.conf.getAll == original_conf


def test_small_landing_files_are_packed_into_few_partitions(spark, lake):
    cores = spark.sparkContext.defaultParallelism
    for i in range(100 * cores):
        folder = land_file(lake, "vendas", f"{i}.csv", "pedido_id\nA")
    lines_df = read_lines(spark, folder)
    assert lines_df.rdd.getNumPartitions() <= cores + 1
    assert lines_df.count() == 200 * cores
