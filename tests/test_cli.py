"""End-to-end tests that run CLI commands in sequence against the same lakehouse."""

from __future__ import annotations

import os

import pytest

from tests.comparison import values
from tests.rows import (
    json_lines,
    land_file,
    local_path,
    make_sale,
    sales_csv,
    weather_report,
)
from tillhouse import cli
from tillhouse.jobs import tables
from tillhouse.jobs.reports import REPORTS
from tillhouse.sources import landing


def test_commands_run_end_to_end(spark, lake, data_root, tmp_path, capsys):
    def run(*command, today="2026-06-01"):
        return cli.main(
            [
                "--root",
                lake.root,
                "--namespace",
                lake.namespace,
                "--today",
                today,
                *command,
            ],
            spark,
        )

    assert run("setup") == 0
    land_file(lake, "vendas", "a.csv", sales_csv(make_sale("A", valor="12.34")))
    land_file(lake, "clima", "a.json", json_lines(weather_report()))
    land_file(lake, "receita", "a.csv", "1,2026-06-01,Sul,5")
    land_file(
        lake,
        "estoque",
        "a.json",
        json_lines({"timestamp": "2026-06-01T10:00:00", "tipo": "saida"}),
    )
    for command in (
        "sales",
        "recluster",
        "dashboard",
        "vendors",
        "declared",
        "live",
        "backtest",
        "products",
        "reload",
    ):
        assert run(command) == 0
    assert run("stock") == run("stock", "--rebuild", "--typed") == 0
    for name in REPORTS:
        assert run("report", name) == 0
    for command in ("stores", "stock-events"):
        assert run(command, "--archive", str(data_root / "sf0.001")) == 0
    assert (
        run("sales", "--recent-days", "7")
        == run("history")
        == run("history", "--as-of", "2026-06-01T12:00")
        == 0
    )
    assert run("sql", f"SELECT nivel FROM {lake.database('gold')}.nivel_estoque") == 0
    assert run("export", str(tmp_path / "out")) == 0
    assert (run("check"), run("check", today="2026-06-02")) == (0, 1)

    assert os.listdir(tmp_path / "out") == ["vendas_2026-06-01.csv"]
    assert lake.read(tables.VENDOR_FACT).first().id_tempo == 20260601
    assert not lake.read(tables.STOCK_LEVELS).isEmpty()
    capsys.readouterr()
    run("sql", f"SELECT receita_dia FROM {lake.database('gold')}.kpi_diario")
    run("tables")
    stdout = capsys.readouterr().out
    assert "12.34" in stdout and tables.SALES_FACT.comment in stdout


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_deduplication_prefers_latest_file_regardless_of_batch_size(
    spark, lake, monkeypatch, files_per_batch
):
    monkeypatch.setattr(landing, "FILES_PER_BATCH", files_per_batch)
    for name, amount in (("z.csv", 1), ("a.csv", 2)):
        folder = land_file(
            lake, "vendas", name, sales_csv(make_sale("A", valor=str(amount)))
        )
        os.utime(local_path(folder) / name, (1e9 + amount, 1e9 + amount))
    for commands in (["sales"], ["reload", "sales"]):
        for command in commands:
            cli.main(
                [
                    "--root",
                    lake.root,
                    "--namespace",
                    lake.namespace,
                    "--today",
                    "2026-06-01",
                    command,
                ],
                spark,
            )
        assert values(lake.read(tables.SALES), "valor") == [2]
