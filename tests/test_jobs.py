"""Tests that batch jobs are idempotent and resumable, and that incremental jobs match a full rebuild."""

from __future__ import annotations

import csv
import os
import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, values
from tests.rows import (
    TODAY,
    make_feed_df,
    json_lines,
    june,
    land_file,
    make_sale,
    sales_csv,
    weather_report,
)
from tests.test_scale import get_query_plan
from tillhouse.jobs import (
    constraints,
    export,
    gold,
    health,
    incremental,
    quarantine,
    silver,
    tables,
)
from tillhouse.jobs.daily import (
    DailyRefreshJob,
    DailySalesJob,
    DailyVendorRevenueJob,
    LandingSource,
    RollingSalesJob,
)
from tillhouse.jobs.quarantine import Quarantine
from tillhouse.jobs.tasks import TaskFailed, run_stages, task_states
from tillhouse.operators.gate import REJECTION_REASON_COL, approved, get_rejected_rows
from tillhouse.plans import kpis, quality, sales, star
from tillhouse.plans.chain import SalesPipeline


def build_sales_pipeline(spark, orders, reports):
    return SalesPipeline.from_raw(
        make_feed_df(spark, "vendas_feed", orders),
        make_feed_df(spark, "clima_feed", reports),
        TODAY,
    )


def make_daily_job(job_cls, lake, today=TODAY):
    return job_cls(
        lake,
        LandingSource(lake.landing_folder("vendas")),
        LandingSource(lake.landing_folder("clima")),
        today,
    )


def list_partition_files(lake, spec, partition):
    return {path for path in lake.read(spec).inputFiles() if partition in path}


def assert_tables_match_rebuild(lake, today):
    rebuilt = SalesPipeline.from_raw(
        lake.read(tables.RAW_SALES), lake.read(tables.RAW_WEATHER), today
    ).stored()
    expected = {
        tables.SALES: approved(rebuilt.judged_orders),
        tables.ENRICHED_SALES: rebuilt.enriched,
        tables.SALES_FACT: rebuilt.fact,
        tables.DAILY_KPIS: rebuilt.daily_kpis,
        tables.PRODUCT_KPIS: kpis.compute_product_kpis(rebuilt.fact),
        tables.PRODUCTS: star.build_product_dimension(rebuilt.enriched),
        tables.CALENDAR: star.build_calendar_dimension(rebuilt.enriched),
    }
    for spec, expected_df in expected.items():
        assert_same_rows(lake.read(spec), expected_df)
    validation_results = {
        quarantine.SALES: rebuilt.judged_orders,
        quarantine.SALES_WITHOUT_WEATHER: rebuilt.matched,
    }
    for entity, validated_df in validation_results.items():
        columns = ("pedido_id", "ingest_ts", "valor", REJECTION_REASON_COL)
        assert values(Quarantine(lake, entity).read(), *columns) == values(
            get_rejected_rows(validated_df), *columns
        )


def test_resumed_run_skips_completed_tasks(lake):
    calls = []

    def run_task(name):
        calls.append(name)
        if calls == ["load", "clean"]:
            raise OSError("the disk is full")
        return 1

    stages = [
        {name: lambda name=name: run_task(name)}
        for name in ("load", "clean", "publish")
    ]
    with pytest.raises(TaskFailed, match="clean"):
        run_stages(lake, "night", stages)
    states = task_states(lake, "night")
    assert [state.state for state in states.values()] == ["ok", "falhou", "pendente"]
    assert "the disk is full" in states["clean"].error
    assert [state.attempt for state in run_stages(lake, "night", stages).values()] == [
        1,
        2,
        2,
    ]
    assert calls == ["load", "clean", "clean", "publish"]


def test_daily_job_is_idempotent_and_health_report_detects_corruption(lake):
    orders = [
        make_sale("A"),
        make_sale("A"),
        make_sale("negative", valor="-1"),
        make_sale("no weather", regiao="Norte"),
    ]
    land_file(lake, "vendas", "a.csv", sales_csv(*orders))
    land_file(
        lake,
        "clima",
        "a.json",
        json_lines(weather_report(), weather_report(regiao="Norte", umidade_pct=101)),
    )
    assert (
        make_daily_job(DailySalesJob, lake).run()
        == make_daily_job(DailySalesJob, lake).run()
    )
    assert values(lake.read(tables.DAILY_KPIS), "total_pedidos", "receita_dia") == [
        (1, 10)
    ]
    assert values(lake.read(tables.QUARANTINE), REJECTION_REASON_COL) == [
        "clima_invalido",
        "clima_nao_encontrado",
        "valor_positivo",
    ]

    def get_failed_checks(today):
        return values(
            health.health_report(lake, today).filter("status = 'FALHOU'"), "verificacao"
        )

    assert get_failed_checks(date(2026, 6, 1)) == []
    fact_table = lake.table(tables.SALES_FACT)
    fact_table.append(
        fact_table.read().withColumn("produto_id", F.lit(2**40)),
        fact_table.partition_by,
    )
    expected = [
        "dim_produto_completa",
        "kpis_conferem",
        "kpis_em_dia",
        "pedidos_preservados",
        "pedidos_unicos",
    ]
    assert get_failed_checks(TODAY) == expected


def test_vendor_job_keeps_latest_report(lake):
    job = DailyVendorRevenueJob(
        lake,
        LandingSource(
            land_file(lake, "receita", "z.csv", "1,2026-06-01,sul,5\n2,,Sul,0")
        ),
        TODAY,
    )
    job.run()
    land_file(lake, "receita", "a.csv", "1,2026-06-01,SUL,3")
    assert [task.rows for task in job.run().values()] == [3, 1, 1]
    assert values(lake.read(tables.VENDOR_KPIS), "regiao", "receita_dia") == [
        ("Sul", 3)
    ]
    assert values(lake.read(tables.QUARANTINE), REJECTION_REASON_COL) == [
        "receita_negativa_ou_zero"
    ]


def test_incremental_daily_job_matches_rebuild_after_failure(spark, lake, monkeypatch):
    rng = random.Random(5)
    days = [f"2026-06-{day:02d}" for day in range(1, 7)]

    def load_batch(batch_id):
        """Append order versions and weather reports. Order ingest times overlap earlier batches and span two months."""
        orders = [
            make_sale(
                rng.choice([None, *"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]),
                data_venda=rng.choice(days),
                produto_id=rng.choice("123"),
                valor=rng.choice(["-1", "0", "1", "2", "3", "4"]),
                ingest_ts=june(1, rng.randint(-2, batch_id)),
            )
            for _ in range(20)
        ]
        orders.append(
            make_sale(
                f"no weather {batch_id}", regiao="Norte", ingest_ts=june(batch_id)
            )
        )
        reports = [
            weather_report(
                day, chuva_mm=rng.choice([-1.0, 0, 1, 2]), ingest_ts=june(batch_id)
            )
            for day in days
        ]
        lake.table(tables.RAW_SALES).append_once(
            make_feed_df(spark, "vendas_feed", orders), f"night-{batch_id}"
        )
        lake.table(tables.RAW_WEATHER).append_once(
            make_feed_df(spark, "clima_feed", rng.sample(reports, 3)),
            f"night-{batch_id}",
        )

    load_batch(1)
    make_daily_job(DailySalesJob, lake, date(2026, 6, 2)).run()
    load_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        TaskFailed, match="silver_vendas"
    ):
        patch.delattr(Quarantine, "release")
        make_daily_job(DailyRefreshJob, lake, date(2026, 6, 3)).run()
    load_batch(3)
    for today in (date(2026, 6, 4), date(2026, 6, 6)):
        make_daily_job(DailyRefreshJob, lake, today).run()
        assert_tables_match_rebuild(lake, today)
    files_before = lake.read(tables.SALES_FACT).inputFiles()
    make_daily_job(DailyRefreshJob, lake).run()
    assert set(lake.read(tables.SALES_FACT).inputFiles()) == set(files_before)

    for batch_id, job_cls in [(4, DailySalesJob), (5, DailyRefreshJob)]:
        load_batch(batch_id)
        make_daily_job(job_cls, lake).run()
        assert lake.table(tables.SALES_FACT).partition_by == ["data"]
        assert not Quarantine(lake, quarantine.SALES_WITHOUT_WEATHER).read().isEmpty()
        assert_tables_match_rebuild(lake, TODAY)


def test_incremental_daily_job_does_not_rewrite_unchanged_partitions(lake):
    days = ["2026-06-01", "2026-06-02"]
    unmatched_sale = make_sale("no weather", data_venda=days[1], regiao="Norte")
    land_file(
        lake,
        "vendas",
        "a.csv",
        sales_csv(unmatched_sale, *(make_sale(day, data_venda=day) for day in days)),
    )
    land_file(lake, "clima", "a.json", json_lines(*map(weather_report, days)))
    make_daily_job(DailyRefreshJob, lake).run()
    quarantine_files = lake.read(tables.QUARANTINE).inputFiles()
    specs = (
        tables.SALES,
        tables.ENRICHED_SALES,
        tables.SALES_FACT,
        tables.DAILY_KPIS,
        tables.DAILY_PRODUCT_TOTALS,
    )
    files_before = [list_partition_files(lake, spec, days[0]) for spec in specs]
    land_file(
        lake,
        "vendas",
        "b.csv",
        sales_csv(make_sale(days[1], data_venda=days[1], valor="1")),
    )
    make_daily_job(DailyRefreshJob, lake).run()
    assert all(files_before) and files_before == [
        list_partition_files(lake, spec, days[0]) for spec in specs
    ]
    assert quarantine_files and set(quarantine_files) == set(
        lake.read(tables.QUARANTINE).inputFiles()
    )
    assert values(lake.read(tables.PRODUCT_KPIS), "total_pedidos", "receita_total") == [
        (2, 11)
    ]


def test_rolling_job_refreshes_default_fact_table_and_leaves_older_days_stale(lake):
    old_day, window_start = "2026-06-22", "2026-06-23"
    land_file(
        lake,
        "vendas",
        "a.csv",
        sales_csv(
            make_sale("A", data_venda=old_day), make_sale("B", data_venda=window_start)
        ),
    )
    land_file(
        lake,
        "clima",
        "a.json",
        json_lines(weather_report(old_day), weather_report(window_start)),
    )
    make_daily_job(DailySalesJob, lake).run()
    old_partition_files = list_partition_files(lake, tables.SALES_FACT, old_day)
    land_file(
        lake,
        "vendas",
        "b.csv",
        sales_csv(
            make_sale("A", data_venda=old_day, valor="1"), make_sale("B", valor="0")
        ),
    )
    make_daily_job(RollingSalesJob, lake).run()
    assert set(lake.read(tables.SALES_FACT).inputFiles()) == old_partition_files
    report_df = quality.check_kpi_staleness(
        lake.read(tables.DAILY_KPIS), lake.read(tables.ENRICHED_SALES)
    )
    assert values(report_df, "data", "receita_dia", "receita_silver", "defasado") == [
        (date(2026, 6, 22), 10, 1, True)
    ]


def test_fact_history_supports_point_in_time_queries(spark, lake):
    amounts = {1: "10", 3: "10", 4: "5", 6: "0", 7: "5"}
    orders = [
        make_sale(None, valor=amount, ingest_ts=june(day))
        for day, amount in amounts.items()
    ]
    orders.append(make_sale(None, valor="99", ingest_ts=june(4), source_file="0.csv"))
    reports = [
        weather_report(ingest_ts=june(2)),
        weather_report(chuva_mm=1.0, ingest_ts=june(5)),
    ]
    reports.append(weather_report(chuva_mm=1.0, umidade_pct=60, ingest_ts=june(8)))
    gold.publish_fact_history(
        lake,
        make_feed_df(spark, "vendas_feed", orders * 2),
        make_feed_df(spark, "clima_feed", reports),
        TODAY,
    )
    periods = [(2, 4, 10, 0), (4, 5, 5, 0), (5, 6, 5, 1), (7, None, 5, 1)]
    history = values(
        lake.read(tables.FACT_HISTORY), "valido_de", "valido_ate", "valor", "chuva_mm"
    )
    assert history == [
        (june(start), end and june(end), *state) for start, end, *state in periods
    ]
    for as_of in map(june, (1, 4, 6, 9)):
        ingested = (
            [row for row in rows if row["ingest_ts"] <= as_of]
            for rows in (orders, reports)
        )
        assert_same_rows(
            gold.fact_as_of(lake, as_of), build_sales_pipeline(spark, *ingested).fact
        )


def test_append_new_orders_handles_initial_load_and_skips_duplicates(spark, lake):
    first = [make_sale("A"), make_sale(None)]
    later = [
        make_sale(order_id, valor=amount, ingest_ts=june(2))
        for order_id, amount in [("A", "5"), (None, "5"), ("B", "5")]
    ]
    later.append(make_sale("late and bad", valor="0", ingest_ts=june(3)))
    feeds = [
        make_feed_df(spark, "vendas_feed", rows)
        for rows in (first, first + later, first + later)
    ]
    increments = [
        incremental.append_new_orders(lake, df, TODAY, f"run {run_id}")
        for run_id, df in enumerate(feeds)
    ]
    assert [increment[1:] for increment in increments] == [
        (2, 2, 0, 2),
        (4, 3, 1, 1),
        (1, 0, 1, 0),
    ]
    assert values(lake.read(tables.SALES), "pedido_id", "valor") == [
        (None, 10),
        ("A", 10),
        ("B", 5),
    ]
    assert values(lake.read(tables.QUARANTINE), "pedido_id", "execucao") == [
        ("late and bad", "run 1")
    ]


def test_merge_upserts_and_deletes_only_in_affected_partitions(spark, lake):
    orders = [
        make_sale("untouched", data_venda="2026-05-31"),
        make_sale("updated", data_venda="2026-05-30"),
        make_sale(None),
    ]
    existing_df = make_feed_df(
        spark, "vendas_feed", [row | {"ingest_ts": june(1, -1)} for row in orders]
    )
    silver.rebuild_sales(lake, existing_df, TODAY, by_day=True)
    files_before = list_partition_files(lake, tables.SALES, "=2026-05-31")
    updates_df = make_feed_df(
        spark,
        "vendas_feed",
        [
            make_sale("updated", valor="5"),
            make_sale(None, valor="0"),
            make_sale("inserted"),
        ],
    )
    assert [
        incremental.merge_orders(lake, updates_df, TODAY).count() for _ in range(2)
    ] == [3, 1]
    expected = [("inserted", 10), ("untouched", 10), ("updated", 5)]
    assert values(lake.read(tables.SALES), "pedido_id", "valor") == expected
    assert values(lake.read(tables.QUARANTINE), "pedido_id", REJECTION_REASON_COL) == [
        (None, "valor_positivo")
    ]
    assert (
        list_partition_files(lake, tables.SALES, "=2026-05-31") == files_before != set()
    )
    single_day_plan = get_query_plan(
        lake.read(tables.SALES).filter(F.col("data_venda") == TODAY)
    )
    assert re.search(r"PartitionFilters: .*data_venda", single_day_plan)


@pytest.mark.parametrize("by_day", [False, True])
def test_update_daily_kpis_rewrites_only_affected_partitions(spark, lake, by_day):
    days = [f"2026-06-0{day}" for day in range(1, 5)]
    orders = [make_sale(day, data_venda=day) for day in days]
    reports = list(map(weather_report, days))
    silver.rebuild_sales(
        lake, make_feed_df(spark, "vendas_feed", orders), TODAY, by_day=by_day
    )
    silver.rebuild_weather(lake, make_feed_df(spark, "clima_feed", reports))
    gold.publish_daily_kpis(
        lake, build_sales_pipeline(spark, orders, reports).daily_kpis, by_day=True
    )
    files_before = list_partition_files(
        lake, tables.DAILY_KPIS, days[3]
    ) | list_partition_files(lake, tables.SALES, days[3])
    redated_orders = [make_sale(days[0], data_venda=days[1], ingest_ts=june(9))]
    invalid_reports = [weather_report(days[2], temp_media=None, ingest_ts=june(9))]
    updates = make_feed_df(spark, "vendas_feed", redated_orders), make_feed_df(
        spark, "clima_feed", invalid_reports
    )
    assert (
        list(map(str, incremental.update_daily_kpis(lake, *updates, TODAY))) == days[:3]
    )
    incremental.update_daily_kpis(lake, *updates, TODAY)
    assert_same_rows(
        lake.read(tables.DAILY_KPIS),
        build_sales_pipeline(
            spark, orders + redated_orders, reports + invalid_reports
        ).daily_kpis,
    )
    assert (
        list_partition_files(lake, tables.DAILY_KPIS, days[3])
        | list_partition_files(lake, tables.SALES, days[3])
        == files_before
        != set()
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_late_arriving_weather_releases_quarantined_sales_once(spark, lake, by_day):
    orders = [make_sale("A"), make_sale(None), make_sale("still held", regiao="Norte")]
    no_weather = build_sales_pipeline(spark, orders, [])
    with_weather = build_sales_pipeline(spark, orders, [weather_report()])
    silver.enrich_sales(
        lake,
        approved(no_weather.judged_orders),
        approved(no_weather.judged_weather),
        by_day=by_day,
    )
    replays = [
        incremental.release_quarantined_sales(
            lake, approved(with_weather.judged_weather)
        )
        for _ in range(2)
    ]
    assert [approved(retried_df).count() for retried_df in replays] == [2, 0]
    assert_same_rows(lake.read(tables.ENRICHED_SALES), with_weather.enriched)
    assert values(lake.read(tables.QUARANTINE), "pedido_id") == ["still held"]


def test_replace_recent_days_clears_days_without_sales_and_skips_older_partitions(
    spark, lake
):
    days = ["2026-06-22", "2026-06-23", "2026-06-30"]
    reports = list(map(weather_report, days))
    gold.publish_fact(
        lake,
        build_sales_pipeline(
            spark, [make_sale(day, data_venda=day) for day in days], reports
        ).enriched,
        by_day=True,
    )
    old_partition_files = list_partition_files(lake, tables.SALES_FACT, days[0])
    corrected = build_sales_pipeline(
        spark, [make_sale(day, data_venda=day, valor="1") for day in days[:2]], reports
    )
    gold.replace_recent_days(lake, corrected.enriched, TODAY, days=7)
    assert values(lake.read(tables.SALES_FACT), "pedido_id", "valor") == [
        (days[0], 10),
        (days[1], 1),
    ]
    assert (
        list_partition_files(lake, tables.SALES_FACT, days[0])
        == old_partition_files
        != set()
    )


def test_quarantine_rewrite_replaces_only_rows_of_same_entity_and_run(spark, lake):
    pipeline = build_sales_pipeline(
        spark,
        [make_sale("A", valor="0"), make_sale("B", valor="0")],
        [weather_report(chuva_mm=-1.0)],
    )
    rejected_df = get_rejected_rows(pipeline.judged_orders)
    sales_quarantine = Quarantine(lake, quarantine.SALES)
    Quarantine(lake, quarantine.WEATHER).record(
        get_rejected_rows(pipeline.judged_weather), "monday"
    )
    for df, run_id in [
        (rejected_df, "monday"),
        (rejected_df, "tuesday"),
        (rejected_df.filter("pedido_id = 'A'"), "monday"),
    ]:
        sales_quarantine.record(df, run_id)
    expected = [
        ("monday", None, -1),
        ("monday", "A", None),
        ("tuesday", "A", None),
        ("tuesday", "B", None),
    ]
    assert (
        values(lake.read(tables.QUARANTINE), "execucao", "pedido_id", "chuva_mm")
        == expected
    )


def test_single_constraint_violation_rejects_entire_file(spark, lake):
    rows = [
        ("good", 1.0),
        ("good", 1.0),
        ("nan", 1.0),
        ("nan", float("nan")),
        ("null", None),
    ]
    reports_df = make_feed_df(
        spark,
        "receita_feed",
        [{"source_file": name, "receita": revenue} for name, revenue in rows],
    )
    for _ in range(2):
        validation_df = constraints.append_positive_revenue(lake, reports_df, "monday")
    expected_rejections = [("nan", "receita_positiva"), ("null", "receita_positiva")]
    assert (
        values(validation_df.filter("NOT aceito"), "source_file", "restricoes")
        == expected_rejections
    )
    assert values(lake.read(tables.POSITIVE_REVENUE), "source_file") == ["good", "good"]


def test_export_overwrites_files_and_round_trips_through_python_csv_reader(
    spark, tmp_path
):
    names = {
        " A ": 'Hub 24", "preto"',
        "B": "duas\r\nlinhas",
        "#C": "barra\\",
        "D": None,
    }
    orders = [make_sale(order_id, produto=name) for order_id, name in names.items()] + [
        make_sale("E", data_venda="2026-06-02")
    ]
    for rows in ([make_sale("replaced")], orders):
        export.export_sales(
            approved(build_sales_pipeline(spark, rows, []).judged_orders), str(tmp_path)
        )
    assert sorted(os.listdir(tmp_path)) == [
        "vendas_2026-06-01.csv",
        "vendas_2026-06-02.csv",
    ]
    with open(tmp_path / "vendas_2026-06-01.csv", newline="", encoding="utf-8") as file:
        reader = csv.DictReader(file)
        assert tuple(reader.fieldnames) == sales.FIELDS
        assert {
            record["pedido_id"]: record["produto"] or None for record in reader
        } == names


def test_order_with_changed_date_is_exported_once(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("")
    for day in ("2026-06-01", "2026-06-02"):
        export.export_sales(
            approved(
                build_sales_pipeline(
                    spark, [make_sale("A", data_venda=day)], []
                ).judged_orders
            ),
            str(tmp_path),
        )
    assert values(
        export.control_totals(spark, str(tmp_path)), "arquivo", "receita"
    ) == [("vendas_2026-06-02.csv", 10)]
    assert (tmp_path / "vendas_2026-06-01.csv").read_text() == ",".join(
        sales.FIELDS
    ) + "\n"
    assert (tmp_path / "notes.txt").read_text() == ""
