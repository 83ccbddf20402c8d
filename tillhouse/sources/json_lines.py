"""Parse JSON Lines data, stored as one JSON object per row in the string column ``line``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.records import (
    json_struct_type,
    get_json_field,
    parse_as_json_array,
    deduplicate_map_keys,
    extract_single_object,
)
from tillhouse.functions.text import case_when
from tillhouse.sources.landing import collect_columns

# Column types for type widening, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def parse_struct_records(
    lines_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Replace ``line`` with a ``record`` struct, which is null unless the line is a single JSON object.

    Field names are case-sensitive, and duplicate keys keep their last value. String fields accept any
    value as its JSON text. In other fields, a type mismatch (including a quoted number) yields null
    without affecting the rest of the record.
    """
    record = F.col("record")
    typed_record = F.struct(
        *[
            get_json_field(record[name], data_type).alias(name)
            for name, data_type in field_types.items()
        ]
    )
    return _parse_json_lines(lines_df, json_struct_type(field_types)).withColumn(
        "record", F.when(record.isNotNull(), typed_record)
    )


def parse_map_records(lines_df: DataFrame) -> DataFrame:
    """Like :func:`parse_struct_records`, but ``record`` is a map of all input fields; read values with ``get_json_field``."""
    return _parse_json_lines(lines_df, "map<string, string>").withColumn(
        "record", deduplicate_map_keys(F.col("record"))
    )


def infer_field_types(
    records_df: DataFrame, numeric_fields: Sequence[str] = ()
) -> dict[str, str | None]:
    """Infer the narrowest type of each field from :func:`parse_map_records`, or None for a field with no values.

    Non-numeric values in ``numeric_fields`` are ignored.
    """
    rank_cases = [
        (
            get_json_field(F.col("value"), data_type).isNotNull(),
            TYPE_WIDENING_ORDER.index(data_type),
        )
        for data_type in ("bigint", "double")
    ]
    rank_cases.append(
        (
            F.col("value").isNotNull() & ~F.col("name").isin(list(numeric_fields)),
            TYPE_WIDENING_ORDER.index("string"),
        )
    )
    fields_df = records_df.select(F.explode("record").alias("name", "value"))
    max_rank_df = fields_df.groupBy("name").agg(F.max(case_when(rank_cases, None)))
    return {
        name: None if rank is None else TYPE_WIDENING_ORDER[rank]
        for name, rank in collect_columns(max_rank_df)
    }


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Return the narrowest common type and occurrence counts for each field with at least one non-null value.

    ``linhas`` counts lines with a value, ``numeros`` lines with a numeric value, and ``arquivos`` files with a value.
    """
    records_df = _parse_json_lines(lines_df, "map<string, variant>", keep_numbers=False)
    entries = F.explode_outer(deduplicate_map_keys(F.col("record")))
    fields_df = records_df.select("source_file", entries.alias("campo", "value"))
    outer_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    grouped_by_type = fields_df.groupBy(
        "campo", "source_file", outer_type.alias("kind")
    )
    value_type = F.col("kind")
    is_number = value_type.isin("BIGINT", "DOUBLE") | value_type.startswith("DECIMAL")
    type_conditions = {
        "bigint": value_type == "BIGINT",
        "double": is_number,
        "boolean": value_type == "BOOLEAN",
        "array": value_type == "ARRAY",
        "struct": value_type == "OBJECT",
    }
    return (
        grouped_by_type.count()
        .filter(value_type != "VOID")
        .groupBy("campo")
        .agg(
            case_when(
                [
                    (F.every(condition), name)
                    for name, condition in type_conditions.items()
                ],
                "string",
            ).alias("tipo"),
            F.sum("count").alias("linhas"),
            F.sum(F.when(is_number, F.col("count")).otherwise(0)).alias("numeros"),
            F.count_distinct("source_file").alias("arquivos"),
        )
    )


def _parse_json_lines(
    lines_df: DataFrame, data_type: str, keep_numbers: bool = True
) -> DataFrame:
    parsed_df = lines_df.withColumn(
        "record", parse_as_json_array(F.col("line"), data_type, keep_numbers)
    ).drop("line")
    return parsed_df.withColumn("record", extract_single_object(F.col("record")))
