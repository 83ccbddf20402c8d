"""Test that streams recover state after a restart and handle replayed batches idempotently."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

from tests.comparison import values
from tests.rows import (
    make_feed_df,
    drop_last_checkpoint_commit,
    json_lines,
    june,
    land_file,
    local_path,
    make_log_record,
    make_stock_movement,
    make_sale,
    append_to_stream,
    weather_report,
)
from tillhouse.jobs import bronze, declared, live, silver, stock, tables
from tillhouse.jobs.daily import LandingSource
from tillhouse.session import ROCKSDB_STATE_STORE_PROVIDER


def test_windows_close_once_drop_late_events_and_recover_them_on_rebuild(lake):
    def run_with_events(job, *minutes):
        job(
            lake,
            append_to_stream(
                lake,
                "estoque_feed",
                [make_stock_movement(minute) for minute in minutes],
            ),
        )
        return values(lake.read(tables.STOCK_WINDOWS), "janela_inicio", "eventos")

    assert run_with_events(stock.close_windows, 0, 4.99, 5, 19.99) == [(june(1), 2)]
    # Minute 1 arrives after its window has closed; minute 6 is 14 minutes late, but its window is still open.
    assert run_with_events(stock.close_windows, 1, 6, 20) == [
        (june(1), 2),
        (june(1, 5), 2),
    ]
    assert run_with_events(stock.rebuild_windows) == [(june(1), 3), (june(1, 5), 2)]
    assert run_with_events(stock.close_windows, 30) == [
        (june(1), 3),
        (june(1, 5), 2),
        (june(1, 15), 1),
    ]


def test_stock_pipeline_resumes_after_bronze_schema_evolution(lake):
    def make_record(minute, **extra_fields):
        return {
            "timestamp": june(1, minute).isoformat(),
            "produto_id": 1,
            "quantidade": "4",
            "tipo": "saida",
            **extra_fields,
        }

    stock.run_stock_pipeline(
        lake, land_file(lake, "estoque", "a.json", json_lines(make_record(0)))
    )
    stock.run_stock_pipeline(
        lake,
        land_file(
            lake,
            "estoque",
            "b.json",
            json_lines(make_record(1, lote="x"), make_record(15)),
        ),
    )
    assert values(
        lake.read(tables.STOCK_LINE_WINDOWS), "janela_inicio", "entrada", "saida"
    ) == [(june(1), 0, 8)]


def test_each_log_record_is_stored_once_as_valid_or_dead_letter(lake):
    # Synthetic corrupt payloads.
    corrupt_payloads = {1: None, 2: b'{"evento_id": "\xff"}'}
    first_batch = [
        make_log_record(0, "a"),
        *(
            make_log_record(offset, "") | {"kafka_value": value}
            for offset, value in corrupt_payloads.items()
        ),
    ]
    second_batch = [
        make_log_record(3, "b", timestamp="soon"),
        make_log_record(4, "c", units="1"),
        make_log_record(5, "a"),
    ]
    for records in (first_batch, second_batch):
        log = append_to_stream(lake, "estoque_log", records)
        stock.set_aside_dead_letters(lake, log)
        bronze.load_log(lake, log)
        drop_last_checkpoint_commit(lake, tables.DEAD_LETTERS)
        drop_last_checkpoint_commit(lake, tables.LOG_RECORDS)
    dead_letters_df = lake.read(tables.DEAD_LETTERS)
    expected_reasons = [
        (1, "vazio"),
        (2, "json_invalido"),
        (3, "sem_horario"),
        (4, "campo_ausente"),
    ]
    assert values(dead_letters_df, "kafka_offset", "motivo") == expected_reasons
    assert (
        dict(
            values(
                dead_letters_df.filter("kafka_offset < 3"),
                "kafka_offset",
                "kafka_value",
            )
        )
        == corrupt_payloads
    )
    assert values(lake.read(tables.VALID_LOG_RECORDS), "kafka_offset") == [0, 5]
    assert values(lake.read(tables.LOG_RECORDS), "kafka_offset") == list(range(6))


def test_duplicate_event_is_ignored_after_restart(lake):
    for records in (
        [make_log_record(0, "a", units=3)],
        [make_log_record(1, "a", units=9), make_log_record(2, "b", minute=15)],
    ):
        stock.deduplicate_store_events(
            lake, append_to_stream(lake, "estoque_log", records)
        )
        stock.close_store_windows(lake)
        drop_last_checkpoint_commit(lake, tables.STORE_EVENTS)
    assert values(lake.read(tables.STORE_EVENTS), "evento_id", "quantidade") == [
        ("a", 3),
        ("b", 1),
    ]
    assert values(
        lake.read(tables.STORE_WINDOWS), "janela_inicio", "venda", "eventos"
    ) == [(june(1), 3, 1)]


def test_stock_levels_match_event_time_replay_for_out_of_order_events(
    lake, monkeypatch
):
    monkeypatch.setattr(stock, "COMPACT_EVERY", 3)
    rng = random.Random(4)
    event_types = ["contagem", *["reposicao", "venda"] * 3]
    events = [
        (
            rng.randrange(6),
            f"e{i}",
            f"L{rng.randrange(25)}",
            rng.choice(event_types),
            rng.randint(-2, 9),
        )
        for i in range(150)
    ]
    for start in range(0, len(events), 50):
        records = [
            make_log_record(
                offset, event_id, minute, event_type, units, loja_id=store_id
            )
            for offset, (minute, event_id, store_id, event_type, units) in enumerate(
                events[start : start + 50], start
            )
        ]
        stock.deduplicate_store_events(
            lake, append_to_stream(lake, "estoque_log", records)
        )
        stock.track_stock_levels(lake)
        expected_levels = defaultdict(int)
        for _, _, store_id, event_type, units in sorted(events[: start + 50]):
            expected_levels[store_id] = (
                units
                if event_type == "contagem"
                else expected_levels[store_id]
                + (units if event_type == "reposicao" else -units)
            )
        assert values(stock.current_levels(lake), "loja_id", "nivel") == sorted(
            expected_levels.items()
        )
        drop_last_checkpoint_commit(lake, tables.STOCK_LEVELS)
    assert sum(values(stock.current_levels(lake), "eventos")) == len(events)
    assert lake.table(tables.STOCK_LEVELS).appends() < 3


def test_small_batch_writes_one_level_per_updated_key_and_leaves_no_temp_files(
    spark, lake
):
    checkpoint_dir = local_path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    for offsets in (range(200), range(200, 206)):
        records = [
            make_log_record(offset, f"e{offset}", loja_id=f"L{offset // 2 % 100}")
            for offset in offsets
        ]
        stock.deduplicate_store_events(
            lake, append_to_stream(lake, "estoque_log", records)
        )
        stock.track_stock_levels(lake)
    assert lake.read(tables.STOCK_LEVELS).count() == 100 + 3
    assert values(stock.current_levels(lake), "nivel") == [-4] * 3 + [-2] * 97
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_stock_events_from_all_sources_are_deduplicated_or_quarantined(spark, lake):
    history = [
        make_stock_movement(0),
        make_stock_movement(0),
        make_stock_movement(0, evento_id="a", tipo="other"),
        make_stock_movement(0, evento_id="b"),
    ]
    lake.table(tables.RAW_STOCK).append(make_feed_df(spark, "estoque_feed", history))
    base_event = {
        "timestamp": june(1).isoformat(),
        "produto_id": 1,
        "quantidade": 2**40,
        "tipo": "saida",
        "regiao": " SUL",
    }
    land_file(
        lake,
        "estoque",
        "a.json",
        json_lines(
            base_event | {"evento_id": "a"}, base_event | {"evento_id": "c"}, {}
        ),
    )
    log = append_to_stream(
        lake, "estoque_log", [make_log_record(0, "a"), make_log_record(1, "b")]
    )
    for _ in range(2):
        assert stock.clean_stock_events(
            lake, LandingSource.of(lake, "estoque"), log
        ) == (5, 2)
    expected = [(None, "feed", "Sul")] * 2 + [
        ("a", "log", None),
        ("b", "feed", "Sul"),
        ("c", "arquivo", "Sul"),
    ]
    assert (
        values(lake.read(tables.STOCK_EVENTS), "evento_id", "origem", "regiao")
        == expected
    )
    quarantined_rows = values(
        lake.read(tables.STOCK_QUARANTINE), "origem", "motivo_reprovacao"
    )
    assert quarantined_rows[1] == ("feed", "operacao_conhecida")


def test_expectations_count_and_write_each_row_exactly_once(lake):
    for sales in (
        [make_sale("A"), make_sale("B", valor="-1", cliente_id=None)],
        [make_sale("C", quantidade="many")],
    ):
        raw_stream = append_to_stream(lake, "vendas_feed", sales)
        declared.apply_expectations(lake, raw_stream)
        declared.dry_run_expectations(lake, raw_stream)
        drop_last_checkpoint_commit(lake, tables.VALIDATED_SALES)
        drop_last_checkpoint_commit(lake, tables.DRY_RUN_COUNTS)
    assert values(lake.read(tables.VALIDATED_SALES), "pedido_id", "aviso") == [
        ("A", False),
        ("C", True),
    ]
    for spec in (tables.EXPECTATION_COUNTS, tables.DRY_RUN_COUNTS):
        totals_df = declared.expectation_totals(lake.read(spec))
        assert (
            values(totals_df, "aprovadas", "reprovadas", "descartadas")
            == [(2, 1, 1)] * 3
        )


def test_live_totals_resume_and_rewrite_only_changed_partitions(spark, lake):
    silver.rebuild_weather(lake, make_feed_df(spark, "clima_feed", [weather_report()]))
    sales = [
        make_sale("A"),
        make_sale("old", data_venda="2025-01-01"),
        make_sale("undated", data_venda=None),
    ]
    live.track_totals(lake, append_to_stream(lake, "vendas_feed", sales))
    initial_files = set(lake.read(tables.LIVE_KPIS).inputFiles())
    raw_stream = append_to_stream(
        lake, "vendas_feed", [make_sale("A"), make_sale("undated", data_venda=None)]
    )
    live.track_totals(lake, raw_stream)
    drop_last_checkpoint_commit(lake, tables.LIVE_KPIS)
    live.track_totals(lake, raw_stream)
    totals_df = lake.read(tables.LIVE_KPIS)
    expected = [
        (None, 2, False),
        (date(2025, 1, 1), 1, False),
        (date(2026, 6, 1), 2, True),
    ]
    assert values(totals_df, "data_venda", "linhas", "clima_encontrado") == expected
    assert len(initial_files & set(totals_df.inputFiles())) == 1


def test_distinct_count_estimates_keep_state_across_restart(lake, settings):
    settings(
        {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER}
    )
    for sales in (
        [make_sale("A"), make_sale(None)],
        [make_sale("A"), make_sale("B", cliente_id="8")],
    ):
        live.track_estimates(lake, append_to_stream(lake, "vendas_feed", sales))
    assert values(
        lake.read(tables.ESTIMATED_KPIS), "linhas", "pedidos", "clientes"
    ) == [(4, 2, 2)]
