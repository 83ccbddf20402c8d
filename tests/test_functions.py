"""Tests for column functions against hand-computed values. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.rows import june
from tillhouse.functions import amounts, dates, parsing, records, text
from tillhouse.plans.regions import REGIONS
from tillhouse.plans.star import CATEGORIES, OTHER_CATEGORY
from tillhouse.sources.literals import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_maps(function, expected, nulls=(), data_type="string"):
        expected = expected | dict.fromkeys(nulls)
        input_df = create_local_dataframe(
            spark, [(value,) for value in expected], f"value {data_type}"
        )
        results = (
            input_df.select(function(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(expected, results)) == expected

    return assert_maps


def test_to_integer_requires_ascii_digits_within_bigint_range(check):
    valid = {
        "7": 7,
        " +007\t": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        "0" * 50 + "1": 1,
    }
    check(
        parsing.to_integer,
        valid,
        nulls=[str(2**63), "1.0", "1e1", "1L", "١", "\xa01", "- 1", "", None],
    )


def test_to_amount_rounds_half_away_from_zero(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        " .5 ": "0.50",
        "1.25E2": "125",
    }
    extreme_exponents = {"1e-999999999": "0", "0e999999999": "0"}
    expected = {
        raw: Decimal(rounded) for raw, rounded in (valid | extreme_exponents).items()
    }
    check(
        parsing.to_amount,
        expected,
        nulls=["9999999999.995", "1e999999999", "1,5", "R$ 1", "NaN", "1d", ".", None],
    )


def test_to_day_requires_valid_full_iso_date(check):
    invalid = [
        "2026-02-29",
        "2026-6-1",
        "2026-06",
        "01/06/2026",
        " 2026-06-01",
        "2026-06-01T00:00:00",
        None,
    ]
    check(
        parsing.to_day,
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min},
        nulls=invalid,
    )


def test_to_instant_defaults_to_utc_without_offset(check):
    valid = {
        "2026-06-01T00:00:00": june(1),
        " 2026-06-01 00:00:00Z ": june(1),
        "2026-05-31T21:00:00-03:00": june(1),
        "2026-06-01T00:00:00.0000019": june(1) + timedelta(microseconds=1),
    }
    check(
        parsing.to_instant,
        valid,
        nulls=["2026-06-01", "2026-06-01T24:00:00", "2026-06-01T10:00", "now", None],
    )


def test_canonicalize_normalizes_regions_including_hyphenated_names(check):
    known = {
        "SUDESTE": "Sudeste",
        " sudeste ": "Sudeste",
        "Sudeste": "Sudeste",
        "CENTRO-OESTE": "Centro-Oeste",
    }
    unknown = {"SÃO  JOÃO": "São  João", "sul\t": "Sul\t", "  ": ""}
    check(
        lambda value: text.canonicalize(value, REGIONS), known | unknown, nulls=[None]
    )
    check(text.capitalized, {"CENTRO-OESTE": "Centro-oeste"})


def test_label_by_keyword_returns_first_matching_category(check):
    expected = {
        "Microfone": "Audio",
        "Cabo para TECLADO": "Perifericos",
        "hub": "Acessorios",
        None: "Outros",
    }
    check(
        lambda name: text.label_by_keyword(name, CATEGORIES, OTHER_CATEGORY), expected
    )


def test_day_and_period_boundaries_use_utc(check):
    check(
        dates.utc_day,
        {june(2, -0.01): date(2026, 6, 1), june(2): date(2026, 6, 2)},
        data_type="timestamp",
    )
    hour_starts = {june(1, 59.9): june(1), june(1, 60): june(1, 60)}
    check(
        lambda timestamp: dates.period_start(timestamp, timedelta(hours=1)),
        hour_starts,
        data_type="timestamp",
    )


def test_week_starts_on_sunday(spark):
    (row,) = (
        spark.range(1)
        .select(*dates.calendar_attributes(F.lit(date(2026, 5, 31))).values())
        .collect()
    )
    assert tuple(row) == (2026, 5, 31, 2, "Sunday", 1, True, "2026-05")


@pytest.mark.parametrize("cents_as", ["bigint", "decimal(30,0)"])
def test_divide_to_cents_avoids_double_rounding(spark, cents_as):
    rng = random.Random(1)
    just_below_half_cent = (Decimal("100.00"), 20_001)
    cases = [
        just_below_half_cent,
        *(
            (Decimal(rng.randint(-999, 999)) / 100, rng.randint(1, 8))
            for _ in range(200)
        ),
    ]
    df = create_local_dataframe(
        spark, [*cases, (Decimal(1), 0)], "amount decimal(22,2), parts int"
    )
    quotients_df = df.select(
        amounts.divide_to_cents(F.col("amount"), F.col("parts"), cents_as)
    )
    actual = [quotient for (quotient,) in quotients_df.collect()]
    assert actual == [
        *(
            (amount / parts).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for amount, parts in cases
        ),
        None,
    ]


def test_csv_parsing_round_trips_csv_writer_output(check):
    rng = random.Random(2)
    expected = {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a ,"\\é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields]
    expected['"' + 'a"",' * 20_000 + '",b'] = ['a",' * 20_000, "b"]
    check(
        lambda line: F.transform(records.split_csv_fields(line), records.csv_value),
        expected,
    )


def test_json_record_requires_exactly_one_complete_object(check):
    valid = {
        '{"n": 1}': {"n": 1, "s": None},
        ' {"n": "1", "s": 2, "N": 3} ': {"n": None, "s": "2"},
    }
    invalid = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"n": 2}',
        '[{"n": 1}]',
        "{'n': 1}",
        "1",
        "",
        None,
    ]

    def parse_record(line):
        record = records.extract_single_object(
            records.parse_as_json_array(line, records.json_struct_type(["n", "s"]))
        )
        fields = records.get_json_field(record["n"], "int").alias(
            "n"
        ), records.get_json_field(record["s"]).alias("s")
        return F.when(record.isNotNull(), F.struct(*fields))

    check(parse_record, valid, invalid)
