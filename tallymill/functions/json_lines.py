"""Strict JSON Lines parsing: each line must contain exactly one JSON object."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallymill.functions.arrays import deduplicate_by_key, evaluate_once

# A random token that will not collide with input data.
_SENTINEL = uuid.uuid4().hex
_CORRUPT_RECORD_COLUMN = "corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL_PATTERN = r'"([^"\\]*(?:\\.[^"\\]*)*+)"'
_STRING_MARKER = "s"
# Match from the end of the previous match through the next numeric value, consuming strings whole.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def _parse_single_object(line: Column, schema: DataType) -> Column:
    """Parse the line with `schema`, or return null unless it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    parsed as the first element of an array whose second element, a sentinel, is reached only if
    nothing follows the object. The parser also continues past malformed values, which are reported
    only in the corrupt record column.
    """
    prefix = f'{{"{_SENTINEL}":['
    suffix = f',{{"{_SENTINEL}":"{_SENTINEL}"}}]}}'
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed = from_json(
        concat(lit(prefix), line, lit(suffix)), wrapper_schema, _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(wrapped: Column) -> Column:
        values = wrapped[_SENTINEL]
        has_sentinel = (size(values) == 2) & (get(values, 1)[_SENTINEL] == _SENTINEL)
        return when(
            wrapped[_CORRUPT_RECORD_COLUMN].isNull() & has_sentinel, get(values, 0)
        )

    return evaluate_once(parsed, unwrap_if_valid)


def parse_string_fields(line: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings, or null if the line is not a JSON object.

    Names are case-sensitive, and duplicate keys take the last value. Missing fields are null.
    Non-string values are returned as JSON text with no whitespace between tokens, and numbers keep
    their original formatting.
    """
    # Wrap numbers in sentinel-tagged strings, or the parser would normalise 1.50 to 1.5.
    escaped_line = regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
    )
    schema = StructType([StructField(name, StringType()) for name in field_names])
    # Access fields by position, because Spark cannot resolve names that differ only in case.
    positional_schema = StructType(
        [StructField(f"_{index}", StringType()) for index in range(len(field_names))]
    )
    sentinel_field = StructField(_SENTINEL, StringType())

    def unescape_numbers(text: Column) -> Column:
        unescaped = regexp_replace(text, f'"?<{_SENTINEL}|{_SENTINEL}>"?', "")
        return when(text.contains(_SENTINEL), unescaped).otherwise(text)

    def unescape_fields(record: Column) -> Column:
        return when(
            record.isNotNull(),
            struct(
                *(unescape_numbers(record[name]) for name in positional_schema.names)
            ),
        )

    parsed = _parse_single_object(escaped_line, StructType([*schema, sentinel_field]))
    return evaluate_once(
        parsed.cast(StructType([*positional_schema, sentinel_field])), unescape_fields
    ).cast(schema)


def field_kinds(line: Column) -> Column:
    """Infer top-level field types as an array of (field, kind), or null if not a JSON object.

    `kind` is long, double, boolean, struct, array, string, empty (the empty string) or null. Only
    the last occurrence of a duplicate key is listed.
    """
    # Prefix every string with a marker, or 7 and "7" would be identical once parsed as strings.
    marked_line = regexp_replace(line, _STRING_LITERAL_PATTERN, f'"{_STRING_MARKER}$1"')
    fields = map_entries(
        _parse_single_object(marked_line, MapType(StringType(), StringType()))
    )
    return transform(deduplicate_by_key(fields), _describe_field)


def _describe_field(pair: Column) -> Column:
    name, value = pair["key"], pair["value"]
    inferred_type = (
        when(value == _STRING_MARKER, "empty")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "long")
        .when(value.isNotNull(), "double")
    )
    return struct(substr(name, lit(2)).alias("field"), inferred_type.alias("kind"))
