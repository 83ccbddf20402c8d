"""Test archive builders. All added rows, including the corrupted text, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.sources.archive import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

# Ingestion timestamps at and just before the cutoffs used by the incremental queries.
LOAD_TIMESTAMPS = [
    datetime(2026, month, day, tzinfo=UTC) + timedelta(microseconds=offset)
    for month, day in ((4, 1), (6, 1), (6, 26), (6, 30))
    for offset in (-1, 0)
]
DAYS = [
    "2026-06-22",
    "2026-06-23",
    "2026-06-29",
    "2026-06-30",
    "2025-06-01",
    "2025-06-02",
]
BAD_DAYS = [
    "2026-07-01",
    "2026-02-30",
    "2026-6-1",
    " 2026-06-01",
    "2026-06-01\n",
    "2026-06-01T00:00",
    "2026",
    "",
    None,
]
REGIONS = ["Sul", "SUL", " norte ", "CENTRO-OESTE", "centro-oeste", "Centro-Oeste"]
BAD_REGIONS = ["Centro Oeste", "Sul\t", "sul\xa0", "", "  ", "são  joão", None]
INTEGERS = ["1", "+2", " 3\t", "004", "7", "100"]
BAD_INTEGERS = [
    "0",
    "-1",
    "101",
    "1.0",
    "1e1",
    "+",
    "1 1",
    "\x011",
    "١",
    str(2**31),
    str(2**63),
    "",
    None,
]
AMOUNTS = [
    "10",
    "0.005",
    "1.005",
    ".5",
    "5.",
    "+1.25E2",
    "1e-2",
    " 7.10\r",
    "9999999999.99",
]
NON_NUMERIC_VALUES = ["NaN", "Infinity", "1d", "0x10", "1,5", "1_0", ".", "", None]
BAD_AMOUNTS = ["0.004", "-0.005", "9999999999.995", "1e400", *NON_NUMERIC_VALUES]
REVENUES = [1.005, 2.675, 0.005, 99999999.99]
BAD_REVENUES = [0.004, -0.005, 99999999.995, 1e300, NAN, -INFINITY, None]
EDGE_CASE_NAMES = [
    'Hub 24", "preto"',
    "duas\r\nlinhas\n",
    "só\rum\\",
    "#😀\t",
    "",
    " ",
    None,
]
PRODUCTS = ["Microfone", " Cabo para TECLADO ", *EDGE_CASE_NAMES]
EVENT_TIMES = [
    "1969-12-31T21:00:01",
    "2026-06-28T23:45:00",
    "2026-06-28 23:49:59.9999999",
    " 2026-06-28T20:50:00-03:00 ",
    "2026-06-29T05:44:59.5+05:45",
    "2026-06-29T23:55:00Z",
    "2026-06-30T23:30:00",
]
BAD_EVENT_TIMES = [
    "2026-06-28",
    "2026-06-28T24:00:00",
    "2026-06-31T10:00:00",
    "2026-06-28T10:00",
    "2026-06-28T10:00:00 UTC",
    None,
]
MALFORMED_JSON = [
    '{"evento_id": "cut", "quantidade": 1, "timestamp": "2026',
    '{"evento_id": "debris", "regiao": "Sul"} x',
    '{"evento_id": "twice"}{"evento_id": "twice"}',
    '{"evento_id": "listed"}, {"evento_id": "listed"}',
    '[{"evento_id": "array", "regiao": "Sul"}]',
    "{'evento_id': 'single quotes'}",
    '"text"',
    "null",
    "17",
]

SALES_FILES = {
    "empty.csv": "",
    "blank.csv": " \n\t\r\n",
    "header only.csv": "pedido_id,Only In Header\n",
    "_hidden 100%+[1].csv": '\n\n Valor ,"PEDIDO_ID",valor,,source_file,a.b`c\r\n'
    '1.5,A,2.5,x,y,z\r\n,,\n"",""\n2,"B,""1"""',
    "ação:1.csv.gz": "pedido_id,regiao\npedido_id,regiao\n  \n C , Sul ,extra\nD\n",
    "~late~": "regiao,valor,quantidade,cliente_id,data_venda,pedido_id\n"
    + "SUL,3.335,3,1,2026-07-02,odd-1\n" * 2,
}
VENDOR_FILES = {
    "empty.csv": "",
    ".odd.csv": 'vendor_id,data,regiao,receita\r\n\n +1 ,2026-07-01,"Sul, ""alto""",1e2,more\n'
    "2,,,NaN\n3\n,,,\n4,2026-07-01,,2.675",
}


def write_edge_case_archive(source: Path, target: Path) -> str:
    """Copy an archive, appending ties, duplicates, boundary values and malformed records."""
    edge_case_rows = _generate_edge_case_rows(random.Random(1))
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows.get(name, []), table.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")
    return str(target)


def write_empty_archive(source: Path, target: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[dict]]:
    def pick(valid, invalid=(None,)):
        return rng.choice(valid if rng.random() < 0.85 else invalid)

    def make_lineage(load_timestamps=LOAD_TIMESTAMPS):
        return {
            "ingest_ts": rng.choice(load_timestamps),
            "source_file": rng.choice(["odd-a", "odd-B", "odd-é"]),
        }

    def make_sale():
        return make_lineage() | {
            "pedido_id": pick(
                [f"odd-{number}" for number in range(400)],
                [None, "", " odd-1", "ODD-1", 'a,"b'],
            ),
            "data_venda": pick(DAYS, BAD_DAYS),
            "cliente_id": pick(INTEGERS, BAD_INTEGERS),
            "produto_id": pick([str(number) for number in range(40)], BAD_INTEGERS),
            "produto": rng.choice(PRODUCTS),
            "quantidade": pick(INTEGERS, BAD_INTEGERS),
            "valor": pick(AMOUNTS, BAD_AMOUNTS),
            "regiao": pick(REGIONS, BAD_REGIONS),
            "file_size": 1,
        }

    def make_weather_report():
        return make_lineage() | {
            "data": pick(DAYS, BAD_DAYS),
            "regiao": pick(REGIONS, BAD_REGIONS),
            "temp_media": pick([20.25, -0.05, 0.15, 19.949], [NAN, INFINITY, None]),
            "chuva_mm": pick([0.0, 1.005, 2.675, 0.004], [-0.1, NAN, INFINITY, None]),
            "umidade_pct": pick([0, 50, 100], [-1, 101, 2**32 + 50, None]),
        }

    def make_vendor_report():
        return make_lineage() | {
            "vendor_id": pick([*range(-3, 30), 2**63 - 1]),
            "data": pick(
                [date.fromisoformat(day) for day in DAYS], [None, date(1999, 1, 1)]
            ),
            "regiao": pick(REGIONS, BAD_REGIONS),
            "receita": pick(REVENUES, BAD_REVENUES),
            "produto_id": pick([1, 2]),
            "quantidade": pick([1, 2]),
        }

    def make_stock_event():
        return {
            "evento_id": pick(
                [f"odd-{number}" for number in range(300)], [None, "", "ODD-1"]
            ),
            "loja_id": pick(
                [f"loja-{number}" for number in range(12)], [None, "LOJA-1"]
            ),
            "produto_id": pick([1, 2, 3]),
            "regiao": pick(REGIONS, BAD_REGIONS),
            "quantidade": pick([1, 5, 20], [0, -3, 2**31 - 1, -(2**31), None]),
            "tipo": pick(["entrada", "saida"], ["Saida", "saída", None]),
            "tipo_evento": pick(
                ["contagem", "reposicao", "venda", "venda"], ["Venda", None]
            ),
        }

    def make_stock_json():
        event = make_stock_event() | {
            "timestamp": pick(EVENT_TIMES, [*BAD_EVENT_TIMES, 17])
        }
        if rng.random() < 0.2:
            field = rng.choice(
                [
                    "produto_id",
                    "quantidade",
                    "loja_id",
                    "lote",
                    "Tipo",
                    "event_time",
                    "a b.c",
                    "",
                ]
            )
            event[field] = rng.choice(
                ["7", " +8 ", 1.5, 2**31, 2**63, True, [1, None], {"a": "b"}, None]
            )
        extra_fields = [
            {"flag": True},
            {"list": []},
            {"nested": {}},
            {"ratio": 0.5},
            {"ratio": 1},
        ]
        return json.dumps(event | pick([{}], extra_fields))

    def make_file_rows(files):
        arrival_times = [datetime(2026, 7, day, tzinfo=UTC) for day in (5, 6, 8, 11)]
        return [
            {
                "file_name": name,
                "landed_ts": rng.choice(arrival_times),
                "file_text": files[name],
            }
            for name in files
        ]

    midnights = [datetime(2026, 6, day, tzinfo=UTC) for day in (29, 30)]
    stock_load_times = [
        midnight + timedelta(seconds=offset)
        for midnight in midnights
        for offset in (-1, 0)
    ]
    payloads = [
        text.encode()
        for text in [
            *(make_stock_json() for _ in range(500)),
            *MALFORMED_JSON,
            "",
            " ",
            "{}",
        ]
    ]
    payloads += [
        None,
        b'{"evento_id": "\xff", "timestamp": "2026-06-29T10:00:00"}',
        b'\n{"produto":\n1}\n',
    ]
    weather_lines = [
        '{"data": "2026-07-02", "regiao": "SUL", "temp_media": 20, "chuva_mm": 1e0, "umidade_pct": 50}',
        '{"data": 20260702, "regiao": ["Sul"], "temp_media": "20", "chuva_mm": true, "umidade_pct": 50.5}',
        '{"Data": "2026-07-02", "temp_media": "NaN", "umidade_pct": 9223372036854775808, "chuva_mm": 2}',
    ]
    return {
        "vendas_feed": [make_sale() for _ in range(1200)],
        "clima_feed": [make_weather_report() for _ in range(150)],
        "receita_feed": [make_vendor_report() for _ in range(500)],
        "estoque_feed": [
            make_stock_event()
            | make_lineage(stock_load_times)
            | {"event_time": pick(EVENT_TIMES, BAD_EVENT_TIMES)}
            for _ in range(500)
        ],
        "estoque_log": [
            {
                "kafka_partition": 100 + offset % 50,
                "kafka_offset": offset,
                "kafka_ts": rng.choice(stock_load_times),
                "kafka_value": payload,
            }
            for offset, payload in enumerate(payloads)
        ],
        "vendas_files": make_file_rows(SALES_FILES),
        "receita_files": make_file_rows(VENDOR_FILES),
        "clima_files": make_file_rows(
            {
                "odd.json": "\r\n".join([*weather_lines, " ", *MALFORMED_JSON]),
                "empty.json": "",
            }
        ),
        "estoque_files": make_file_rows(
            {
                "odd.json": "\n".join(
                    [
                        *(make_stock_json() for _ in range(500)),
                        "",
                        "{}",
                        *MALFORMED_JSON,
                    ]
                )
            }
        ),
    }
