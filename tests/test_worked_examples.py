"""Test reports on small synthetic edge cases against hand-calculated results."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import values
from tests.rows import june, make_stock_movement, make_sale, weather_report
from tillhouse.queries import analytics, audits, forecasting, inventory, monitoring

FRIDAY = "2026-06-05"
SATURDAY = "2026-06-06"
SUNDAY = "2026-06-07"


@pytest.fixture
def run(spark, empty_archive, tmp_path):
    """Run a query over an archive containing only the given feeds, and return its sorted rows."""

    def run_query(query, **feeds: list[dict]) -> list[tuple]:
        folder = shutil.copytree(
            empty_archive, tmp_path / "archive", dirs_exist_ok=True
        )
        for name, rows in feeds.items():
            path = folder / (
                f"{name}.parquet"
                if name.endswith("_stored")
                else f"{name}_feed.parquet"
            )
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
        result_df = query(spark, str(folder))
        return values(result_df, *result_df.columns)

    return run_query


def test_monthly_shares_exclude_sales_with_null_product_id(run):
    sales = [
        make_sale("A", data_venda=FRIDAY),
        make_sale("B", data_venda=SATURDAY, valor="20"),
        make_sale("C", data_venda=FRIDAY, produto_id="2", produto="Fone"),
        make_sale("D", data_venda=FRIDAY, produto_id=None),
    ]
    assert run(
        analytics.star_monthly_revenue,
        vendas=sales,
        clima=list(map(weather_report, (FRIDAY, SATURDAY))),
    ) == [
        ("2026-06", "Sul-Sudeste", "Audio", 1, 1, 2, 10, 0, 0.25),
        ("2026-06", "Sul-Sudeste", "Perifericos", 2, 1, 4, 30, 20, 0.75),
    ]


def test_dry_days_count_for_every_category_and_any_rainfall_counts_as_rainy(run):
    sales = [
        make_sale("A", data_venda=FRIDAY),
        make_sale("B", data_venda=SATURDAY, produto_id="2", produto="Fone"),
    ]
    weather = [
        weather_report(FRIDAY),
        weather_report(SATURDAY),
        weather_report(SUNDAY, chuva_mm=0.001),
    ]
    assert run(
        analytics.rain_effect_by_category,
        vendas=[*sales, make_sale("C", data_venda=SUNDAY)],
        clima=weather,
    ) == [
        ("Sul", "Audio", False, 2, 1, 10, 5.0),
        ("Sul", "Perifericos", False, 2, 1, 10, 5.0),
        ("Sul", "Perifericos", True, 1, 1, 10, 10.0),
    ]


def test_region_ranking_breaks_ties_by_code_point_and_ignores_superseded_reports(run):
    rows = [
        (1, "sul", 99.0, 1),
        (1, "sul", 5.0, 2),
        (2, "área", 5.0, 1),
        (3, "", 6.0, 1),
        (4, "Norte", 0.0, 1),
    ]
    reports = [
        {
            "vendor_id": vendor_id,
            "regiao": region,
            "receita": revenue,
            "ingest_ts": june(day),
            "source_file": "a",
        }
        for vendor_id, region, revenue, day in rows
    ]
    expected = [("", "", 6, 1), ("Sul", "SUL", 5, 2), ("Área", "ÁREA", 5, 3)]
    assert run(analytics.region_revenue_ranking, receita=reports) == expected


def test_running_balance_normalises_regions_splits_at_window_boundary_and_can_be_negative(
    run,
):
    movements = [
        make_stock_movement(4.99, quantidade=2),
        make_stock_movement(5, tipo="saida", quantidade=3, regiao=" SUL"),
    ]
    movements.append(make_stock_movement(5, tipo="x"))
    expected = [
        (1, "Sul", june(1), 2, 0, 2),
        (1, "Sul", june(1, 5), 0, 3, -1),
        (1, "Sul", june(1, 10), 0, 0, -1),
    ]
    assert (
        run(
            inventory.stock_running_balance,
            estoque=[*movements, make_stock_movement(10, quantidade=None)],
        )
        == expected
    )


def test_outflows_join_to_sales_on_utc_date(run):
    outflow = make_stock_movement(
        0,
        tipo="saida",
        quantidade=5,
        produto_id=101,
        event_time="2026-05-31T22:00:00-03:00",
    )
    sales = [
        make_sale("A"),
        make_sale("B", regiao="Norte"),
        make_sale("C", data_venda="2026-05-31"),
    ]
    expected = [
        (date(2026, 6, 1), "Norte", 101, 0, 2, -2),
        (date(2026, 6, 1), "Sul", 101, 5, 2, 3),
    ]
    assert (
        run(inventory.stock_outflow_vs_sales, estoque=[outflow], vendas=sales)
        == expected
    )


def test_event_can_be_late_even_if_its_window_is_after_all_published_windows(run):
    late_event = make_stock_movement(630, ingest_ts=june(30))
    on_time_event = make_stock_movement(650, ingest_ts=june(30))
    events = [
        make_stock_movement(600),
        make_stock_movement(660),
        late_event,
        on_time_event,
    ]
    assert run(inventory.stock_late_events, estoque=events) == [(june(1, 630), 1, 1, 0)]


def test_latest_windows_returns_twenty_closed_windows_with_nulls_first(run):
    events = [
        make_stock_movement(0),
        *(
            make_stock_movement(5, produto_id=product_id)
            for product_id in (None, *range(20))
        ),
        make_stock_movement(20),
    ]
    actual = [
        row[:2] + row[3:4]
        for row in run(inventory.stock_latest_windows, estoque=events)
    ]
    assert actual == [
        (rank, june(1, 5), product_id)
        for rank, product_id in enumerate((None, *range(19)), start=1)
    ]


def test_monitoring_reports_one_outcome_per_row_and_row_counts_per_layer(run):
    feeds = {
        "vendas": [
            *[make_sale("A")] * 2,
            make_sale("A", valor="7", source_file="b.csv"),
            make_sale("rejected", valor="0"),
            make_sale("invalid weather", regiao="Norte", valor="3"),
            make_sale("no weather", regiao="Nordeste", valor="4"),
        ],
        "clima": [
            weather_report(),
            weather_report(regiao="Norte", umidade_pct=101),
            weather_report(FRIDAY, chuva_mm=-1.0),
        ],
    }
    assert run(monitoring.source_file_quality, **feeds) == [
        ("a.csv", 5, 2, 1, 2, 0, 0),
        ("b.csv", 1, 0, 0, 0, 1, 7),
    ]
    gaps = [row[1:] for row in run(monitoring.weather_gaps, **feeds)]
    assert gaps == [
        ("Nordeste", "clima_ausente", 1, 4),
        ("Norte", "clima_invalido", 1, 3),
    ]
    counts = {
        table: row_count
        for _, table, row_count in run(monitoring.layer_row_counts, **feeds)
    }
    count_overrides = {
        "vendas_files": 0,
        "clima_files": 0,
        "vendas_feed": 6,
        "clima_feed": 3,
        "silver_sales": 3,
    }
    assert len(counts) == 14 and counts == dict.fromkeys(
        counts, 1
    ) | count_overrides | {"quarantine_unified": 5}


def test_fanout_check_allows_exactly_1000_fact_rows(run):
    region_sizes = {"Sul": 1000, "Norte": 1001}
    sales = [
        make_sale(f"{region}{i}", regiao=region)
        for region, size in region_sizes.items()
        for i in range(size)
    ]
    sales.append(make_sale("held", regiao="Norte", data_venda=FRIDAY))
    weather = [weather_report(regiao=region) for region in region_sizes]
    assert run(monitoring.fact_fanout_check, vendas=sales, clima=weather) == [
        ("Norte", 1001, 1002, 1)
    ]


def test_naive_forecasts_start_on_the_eighth_day_with_sales(run):
    amount_by_day = {f"2026-06-{2 * amount:02d}": str(amount) for amount in range(1, 9)}
    sales = [
        make_sale(day, data_venda=day, valor=amount)
        for day, amount in amount_by_day.items()
    ]
    assert run(
        forecasting.demand_baseline_errors,
        vendas=sales,
        clima=list(map(weather_report, amount_by_day)),
    ) == [
        ("Sul", "media_movel_7", 1, 4.0, 0.5),
        ("Sul", "receita_d1", 1, 1.0, 0.125),
        ("Sul", "receita_d7", 1, 7.0, 0.875),
    ]


def test_unparseable_values_are_counted_separately_from_nulls(run):
    sales = [make_sale("A", quantidade=str(2**31), valor=None)]
    sales.append(make_sale("B", quantidade=str(2**31 - 1), data_venda="2026-02-30"))
    actual = {
        field: counts
        for field, *counts in run(monitoring.sales_unreadable_values, vendas=sales)
    }
    invalid_field_counts = {
        "data_venda": [2, 0, 1],
        "quantidade": [2, 0, 1],
        "valor": [2, 1, 0],
    }
    assert (
        actual
        == {"cliente_id": [2, 0, 0], "produto_id": [2, 0, 0]} | invalid_field_counts
    )


def test_audits_report_each_discrepancy_type_and_allow_resent_orders_and_split_totals(
    run,
):
    def make_orders(*order_ids: int | None, **fields) -> list[dict]:
        return [{"pedido_id": order_id, **fields} for order_id in order_ids]

    def make_product_total(
        product_id: int | None, order_count: int, revenue: str
    ) -> dict:
        return {
            "produto_id": product_id,
            "total_pedidos": order_count,
            "receita_total": Decimal(revenue),
        }

    split_totals = [make_product_total(7, 1, "1")] * 2
    stored_tables = {
        "vendas_stored": make_orders(1, 1, 2, 3, 4, 5, None),
        "quarentena_stored": make_orders(3, 5, 5, None),
        "fato_stored": make_orders(1, 3, produto_id=7, valor=Decimal(1))
        + make_orders(4, 4, 6, valor=Decimal(1)),
        "kpi_produto_stored": [
            *split_totals,
            make_product_total(None, 3, "2.99"),
            make_product_total(8, 1, "5"),
        ],
        "dim_produto_stored": [{"produto_id": product_id} for product_id in (7, 7, 8)],
    }
    assert [
        (row[0], row[-1]) for row in run(audits.stored_order_faults, **stored_tables)
    ] == [
        (2, "perdido"),
        (3, "publicado_e_reprovado"),
        (4, "duplicado_no_fato"),
        (5, "duplicado_na_quarentena"),
        (6, "sem_origem"),
    ]
    expected_kpi_errors = [
        (None, "ausente", 5, 5),
        (None, "divergente", 0, Decimal("0.01")),
        (8, "sem_vendas", -1, -5),
    ]
    assert [
        row[3:] for row in run(audits.stored_kpi_faults, **stored_tables)
    ] == expected_kpi_errors
    expected_dimension_errors = [
        (None, 0, 3, "ausente"),
        ("7", 2, 2, "duplicada"),
        ("8", 1, 0, "sem_vendas"),
    ]
    assert [
        row[1:]
        for row in run(audits.stored_dimension_faults, **stored_tables)
        if row[0] == "dim_produto"
    ] == expected_dimension_errors
