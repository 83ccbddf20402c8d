"""Extract fields from CSV or JSON records stored in a string column."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text before the next number outside a JSON string, then the number itself.
_UP_TO_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
)
# Randomized to avoid collisions with source data. It never appears in the output.
_SENTINEL = f"#{uuid4().hex[:12]}"


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. ``from_csv`` would need the field count in advance."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def csv_value(field: Column) -> Column:
    """Unquote a field from :func:`split_csv_fields`, returning null if it is empty."""
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD}\z")
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_as_json_array(
    text: Column, data_type: str, preserve_numbers: bool = True
) -> Column:
    """Parse the text as the first element of a JSON array, to be unwrapped by :func:`extract_single_object`.

    ``from_json`` stops after the first value and ignores trailing garbage, so a sentinel element is appended
    to force it to validate the full text. It also reformats numbers and makes them indistinguishable from
    strings, so they are tagged and quoted first; read them with :func:`get_json_field`.
    """
    if preserve_numbers:
        text = F.regexp_replace(text, _UP_TO_NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"')
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":""}}]')),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )


def json_struct_type(field_names: Iterable[str]) -> str:
    """Build the DDL struct type for reading only the given fields with :func:`parse_as_json_array`."""
    return (
        "struct<"
        + ", ".join(f"`{name}`: string" for name in (*field_names, _SENTINEL))
        + ">"
    )


def extract_single_object(parsed_array: Column) -> Column:
    """Return the record from :func:`parse_as_json_array`, or null unless the input was exactly one JSON object."""
    return F.when(F.get(parsed_array, 1)[_SENTINEL].isNotNull(), F.get(parsed_array, 0))


def get_json_field(field: Column, data_type: str = "string") -> Column:
    """Cast a parsed field to ``data_type``. Strings keep any value's source text; numeric types accept only numbers."""
    if data_type == "string":
        # Tagged numbers nested in an array or object are still quoted.
        return F.when(
            field.contains(_SENTINEL), F.regexp_replace(field, f'"?{_SENTINEL}"?', "")
        ).otherwise(field)
    if data_type == "boolean":
        return F.when(field.isin("true", "false"), field == "true")
    return F.when(
        field.startswith(_SENTINEL), F.replace(field, F.lit(_SENTINEL))
    ).try_cast(data_type)


def deduplicate_map_keys(record: Column) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last value to match struct parsing."""
    keys = F.map_keys(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    unique_entries = F.filter(F.map_entries(record), is_last_occurrence)
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys),
        F.map_from_entries(unique_entries),
    ).otherwise(record)
