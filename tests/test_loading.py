"""Tests for exactly-once file and log ingestion across restarts. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import os
import shutil
from datetime import timedelta

import pytest

from tests.comparison import values
from tests.rows import (
    make_feed_df,
    drop_last_checkpoint_commit,
    json_lines,
    june,
    land_file,
    local_path,
    make_log_record,
    make_sale,
    sales_csv,
    append_to_stream,
)
from tillhouse.jobs import bronze, declared, setup, stock, tables
from tillhouse.sources import landing
from tillhouse.sources.broker import Subscription, to_log_records
from tillhouse.sources.literals import create_local_dataframe
from tillhouse.streaming.sinks import MissingCheckpointError, running


@pytest.mark.parametrize(
    ("load", "spec", "text"),
    [
        (bronze.load_sales, tables.RAW_SALES, "regiao\nSul\n"),
        (bronze.load_weather, tables.RAW_WEATHER, '{"regiao": "Sul"}'),
        (bronze.load_vendor_reports, tables.RAW_VENDOR_REPORTS, "1,2026-06-01,Sul,5"),
        (bronze.load_stock_lines, tables.STOCK_LINES, '{"regiao": "Sul"}'),
        (bronze.load_typed_stock, tables.TYPED_STOCK, '{"regiao": "Sul"}'),
    ],
    ids=["sales", "weather", "vendors", "stock lines", "typed stock"],
)
def test_files_load_exactly_once_after_restart_regardless_of_age(
    lake, load, spec, text
):
    load(lake, land_file(lake, "feed", "first", text))
    drop_last_checkpoint_commit(lake, spec)
    folder = land_file(lake, "feed", "old", text)
    os.utime(local_path(folder) / "old", (1e9, 1e9))
    load(lake, folder)
    assert values(lake.read(spec), "source_file", "regiao") == [
        ("first", "Sul"),
        ("old", "Sul"),
    ]
    assert None not in values(lake.read(spec), "ingest_ts")


def test_backlog_loads_in_bounded_batches_with_schema_evolution(lake, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_BATCH", 1)
    land_file(lake, "vendas", "a.csv", "pedido_id,valor\nA,1\n")
    query = bronze.load_sales(
        lake,
        land_file(lake, "vendas", "b.csv", " Canal ,VALOR,pedido_id\r\nsite,2,B\r\n"),
    )
    assert query.lastProgress.batchId == 1
    assert values(lake.read(tables.RAW_SALES), "pedido_id", "valor", "canal") == [
        ("A", "1", None),
        ("B", "2", "site"),
    ]


def test_file_split_across_partitions_uses_single_header(lake, settings):
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    order_ids = [f"order-{i:04d}" for i in range(300)]
    bronze.load_sales(
        lake,
        land_file(
            lake, "vendas", "a.csv", "\n" * 700 + "\n".join(["pedido_id", *order_ids])
        ),
    )
    assert values(lake.read(tables.RAW_SALES), "pedido_id") == order_ids
    assert len(lake.read(tables.RAW_SALES).inputFiles()) > 4


def test_new_stock_fields_become_columns_without_name_collisions(lake):
    bronze.load_stock_lines(
        lake, land_file(lake, "estoque", "a.json", json_lines({"tipo": "entrada"}))
    )
    record = {"tipo": "saida", "Tipo": "other", "lote": 7, "source_file": "forged"}
    bronze.load_stock_lines(
        lake, land_file(lake, "estoque", "b.json", json_lines(record))
    )
    actual = values(
        lake.read(tables.STOCK_LINES),
        "source_file",
        "tipo",
        landing.column_name("Tipo", ()),
        "lote",
    )
    assert actual == [
        ("a.json", "entrada", None, None),
        ("b.json", "saida", "other", "7"),
    ]


def test_typed_loader_adds_extra_fields_from_inferred_schema(lake):
    lines = json_lines({"quantidade": "n/d", "peso": 1}, {"quantidade": 3, "peso": 0.5})
    folder = land_file(lake, "estoque", "a.json", lines)
    bronze.infer_stock_schema(lake, folder)
    bronze.load_typed_stock(lake, folder)
    assert values(lake.read(tables.STOCK_FIELDS), "campo", "tipo") == [
        ("peso", "double"),
        ("quantidade", "string"),
    ]
    assert values(lake.read(tables.TYPED_STOCK), "quantidade", "peso") == [
        (None, 1.0),
        (3, 0.5),
    ]


def test_json_readers_reject_malformed_lines_preserve_number_text_and_keep_last_duplicate_key(
    lake,
):
    malformed = [
        '{"regiao":"a"},{"regiao":"b"},{"regiao":"c"}]',
        '{"regiao":"a"},null,null] junk',
    ]
    malformed += ['{"regiao":01}', "{1:2}"]
    numbers = [
        "1.50",
        "1e2",
        "1e999",
        "-0",
        "12345678901234567890.123",
        '[1.0,{"a":2E+1},"3"]',
    ]
    lines = [
        *malformed,
        *(f'{{"regiao": {text} }}' for text in numbers),
        '{"regiao":"a","regiao":"b \\" 1.0,"}',
    ]
    expected = [None] * len(malformed) + sorted([*numbers, 'b " 1.0,'])
    folder = land_file(lake, "feed", "a.json", "\n".join(lines))
    loaders = {
        tables.RAW_WEATHER: bronze.load_weather,
        tables.STOCK_LINES: bronze.load_stock_lines,
        tables.TYPED_STOCK: bronze.load_typed_stock,
    }
    for spec, load in loaders.items():
        load(lake, folder)
        assert values(lake.read(spec), "regiao") == expected
    bronze.infer_stock_schema(lake, folder)
    assert values(lake.read(tables.STOCK_FIELDS), "campo", "linhas", "numeros") == [
        ("regiao", 7, 5)
    ]

    payloads = [line.replace("regiao", "loja_id").encode() for line in lines]
    records = [
        make_log_record(offset, "") | {"kafka_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    stream = append_to_stream(lake, "estoque_log", records)
    bronze.load_log(lake, stream)
    stock.set_aside_dead_letters(lake, stream)
    assert values(lake.read(tables.LOG_RECORDS), "loja_id") == expected
    assert values(
        lake.read(tables.DEAD_LETTERS).filter("motivo = 'json_invalido'"),
        "kafka_offset",
    ) == [0, 1, 2, 3]


def test_weather_loader_adds_new_fields_and_preserves_declared_types(lake):
    for name, record in {
        "a": {"vento_kmh": 3, "umidade_pct": 50},
        "b": {"vento_kmh": 3.5, "umidade_pct": 50.5},
    }.items():
        bronze.load_weather(lake, land_file(lake, "clima", name, json_lines(record)))
    assert values(lake.read(tables.RAW_WEATHER), "vento_kmh", "umidade_pct") == [
        (3.0, 50),
        (3.5, None),
    ]


def test_column_types_widen_across_runs_without_data_loss_or_duplicates(lake):
    table = lake.table(tables.EVOLVING_STOCK)
    records = [
        {"units": 2**40, "lot": 1, "unused": None},
        {"units": 0.5, "Lot": 2},
        {"units": "n/d", "lot": "x"},
    ]
    for i, record in enumerate(records):
        bronze.load_json(
            table,
            land_file(lake, "estoque", f"{i}.json", json_lines(record)),
            {"units": "int"},
        )
        drop_last_checkpoint_commit(lake, table.spec)
    (renamed_col,) = bronze.get_source_field_names(table)
    df = table.read().drop(*bronze.LINEAGE_COLUMNS)
    assert df.dtypes == [
        ("units", "double"),
        ("lot", "string"),
        (renamed_col, "bigint"),
    ]
    assert values(df, *df.columns) == [
        (None, "x", None),
        (0.5, None, 2),
        (2**40, "1", None),
    ]


def test_exceeding_column_limit_fails_load_without_adding_columns(lake, monkeypatch):
    monkeypatch.setattr(landing, "MAX_COLUMNS", 5)
    with pytest.raises(Exception, match="more than 5 field names"):
        bronze.load_stock_lines(
            lake,
            land_file(
                lake, "estoque", "a.json", json_lines({f"id{n}": 1 for n in range(6)})
            ),
        )
    assert "id0" not in lake.read(tables.STOCK_LINES).columns


def test_streaming_loader_picks_up_new_files_while_running(lake):
    query = bronze.load_vendor_reports(
        lake, lake.landing_folder("receita"), every=timedelta(milliseconds=100)
    )
    with running(query):
        land_file(lake, "receita", "a.csv", "1,2026-06-01,Sul,5")
        query.processAllAvailable()
        assert values(lake.read(tables.RAW_VENDOR_REPORTS), "vendor_id") == [1]
        land_file(lake, "receita", "b.csv", "2,2026-06-01,Sul,5")
    assert values(lake.read(tables.RAW_VENDOR_REPORTS), "vendor_id") == [1, 2]
    assert not query.isActive


def test_missing_checkpoint_raises_and_reload_creates_no_downstream_duplicates(lake):
    folder = land_file(lake, "vendas", "a.csv", sales_csv(make_sale("A")))
    declared.run_declarative_pipeline(lake, folder)
    shutil.rmtree(local_path(lake.table(tables.RAW_SALES).progress_folder))
    land_file(lake, "vendas", "b.csv", sales_csv(make_sale("B")))
    with pytest.raises(MissingCheckpointError):
        bronze.load_sales(lake, folder)
    bronze.reload_sales(lake, folder)
    declared.run_declarative_pipeline(lake, folder)
    assert values(lake.read(tables.RAW_SALES), "pedido_id") == ["A", "B"]
    assert values(lake.read(tables.VALIDATED_SALES_KPIS), "pedidos", "receita") == [
        (2, 20)
    ]
    assert sorted(os.listdir(local_path(folder))) == ["a.csv", "b.csv"]


def test_setup_is_idempotent(spark, lake):
    for _ in range(2):
        setup.create_lakehouse(lake)
        setup.import_history(
            lake,
            {
                tables.RAW_SALES: make_feed_df(
                    spark, "vendas_feed", [make_sale("A"), make_sale("A")]
                )
            },
        )
    setup.require_managed(lake, [tables.RAW_SALES])
    assert values(setup.table_inventory(lake), "tabela", "linhas") == [
        (lake.table(tables.RAW_SALES).name, 2)
    ]


def test_log_tail_skips_backlog_only_on_first_start(spark, lake):
    log = []
    for offsets, now in [([0, 1], june(2, 0.5)), ([2, 5], june(3))]:
        records = [make_log_record(offset, "event") for offset in offsets]
        log += records
        stream = append_to_stream(lake, "estoque_log", records)
        bronze.load_log_tail(
            lake,
            bronze.skip_backlog(
                lake, stream, make_feed_df(spark, "estoque_log", log), now
            ),
        )
    assert values(lake.read(tables.LOG_TAIL), "kafka_offset") == [1, 2, 5]


def test_subscription_uses_sasl_ssl_and_hides_password_in_repr():
    # The broker address and credentials are dummy values.
    subscription = Subscription(
        "broker.invalid:9093", "stock", "reader", 'not"a\\secret', "latest"
    )
    options = subscription.options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'required username="reader" password="not\\"a\\\\secret";'
    )
    assert (
        options["startingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in options
    )
    assert "secret" not in repr(subscription)


def test_kafka_records_convert_to_archived_log_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = to_log_records(
        create_local_dataframe(spark, [(None, b"{}", "stock", 3, 17, june(1))], schema)
    )
    assert records_df.dtypes == make_feed_df(spark, "estoque_log", []).dtypes
    assert values(records_df, *records_df.columns) == [(17, 3, june(1), b"{}")]
