"""Tests that approximate and nondeterministic queries stay within their stated bounds of the exact result."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import assert_same_table, run_sql
from tillhouse.queries import (
    analytics,
    analytics_sql,
    inventory,
    inventory_sql,
    maintenance,
    monitoring,
    sales_streams,
    sales_streams_sql,
)


@pytest.mark.parametrize(
    ("query", "statement", "estimates"),
    [
        (
            analytics.customer_reach_approx,
            analytics_sql.EXACT_CUSTOMER_REACH,
            ["clientes_7d", "clientes_30d"],
        ),
        (
            sales_streams.kpi_daily_approx,
            sales_streams_sql.EXACT_DAILY_DISTINCTS,
            ["pedidos", "clientes"],
        ),
    ],
    ids=["customer reach", "daily distinct counts"],
)
def test_distinct_counts_are_within_five_percent(
    spark, odd_archive, query, statement, estimates
):
    approx = query(spark, odd_archive).toArrow()
    exact = run_sql(odd_archive, statement)
    assert_same_table(approx.drop_columns(estimates), exact.drop_columns(estimates))
    date_col = approx.column_names[0]
    exact_by_key = {(row[date_col], row["regiao"]): row for row in exact.to_pylist()}
    for row in approx.to_pylist():
        for name in estimates:
            assert row[name] == pytest.approx(
                exact_by_key[row[date_col], row["regiao"]][name], rel=0.05, abs=2
            )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, odd_archive
):
    exact = {
        row["hora"]: row["delays"]
        for row in run_sql(odd_archive, inventory_sql.SORTED_DELAYS).to_pylist()
    }
    hourly_stats = (
        inventory.stock_delay_quantiles(spark, odd_archive).toArrow().to_pylist()
    )
    assert sorted(row["hora"] for row in hourly_stats) == sorted(exact)
    for row in hourly_stats:
        delays = exact[row["hora"]]
        assert (row["eventos"], row["atraso_max"]) == (len(delays), delays[-1])
        assert row["acima_10min"] == sum(delay > 600 for delay in delays)
        tolerance = 1 + 0.002 * len(delays)
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )


def test_preview_returns_ten_fact_rows_and_total_count(spark, odd_archive):
    preview = monitoring.fact_preview(spark, odd_archive).toArrow()
    sample = preview.drop_columns("total_linhas")
    fact_rows = (
        run_sql(odd_archive, analytics_sql.SALES_FACT)
        .select(sample.column_names)
        .to_pylist()
    )
    assert preview["total_linhas"].to_pylist() == [len(fact_rows)] * 10
    assert len(sample["pedido_id"].unique()) == 10
    assert all(row in fact_rows for row in sample.to_pylist())


def test_reclustering_preserves_totals_and_splits_few_groups_across_files(
    spark, odd_archive
):
    layout = maintenance.fact_recluster(spark, odd_archive).toArrow()
    sql = f"SELECT data, regiao, total_pedidos AS linhas, receita_dia AS receita FROM ({analytics_sql.DAILY_KPIS})"
    assert_same_table(
        layout.drop_columns(["arquivos", "total_arquivos"]), run_sql(odd_archive, sql)
    )
    (file_count,) = layout["total_arquivos"].unique().to_pylist()
    assert sum(layout["arquivos"].to_pylist()) < layout.num_rows + file_count
