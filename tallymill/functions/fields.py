"""Split delimited lines into fields and parse numeric values.

Splitting does not handle quotes or trim whitespace. Fields are 0-indexed, and trailing empty ones
are dropped. Malformed input yields null instead of raising, regardless of the session's ANSI mode.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import get, length, split, substring, translate, when
from pyspark.sql.types import StructType


def _build_integer_pattern(bits: int) -> str:
    """Build a regex for a signed integer that fits in `bits` bits, allowing leading zeros."""
    max_value = str(2 ** (bits - 1) - 1)
    shorter_pattern = f"[0-9]{{1,{len(max_value) - 1}}}"
    below_max_patterns = [
        f"{max_value[:index]}[0-{int(digit) - 1}][0-9]{{{len(max_value) - index - 1}}}"
        for index, digit in enumerate(max_value)
        if digit != "0"
    ]
    return f"(?:[+-]?0*(?:{'|'.join([shorter_pattern, *below_max_patterns, max_value])})|-0*{2 ** (bits - 1)})"


INTEGER_PATTERN = _build_integer_pattern(32)
LONG_PATTERN = _build_integer_pattern(64)
UNSIGNED_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
DECIMAL_PATTERN = f"[+-]?{UNSIGNED_DECIMAL_PATTERN}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer, or return null if invalid."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column, signed: bool = True) -> Column:
    """Parse digits with an optional fractional part as a double, or return null if invalid."""
    return when(
        matches(text, DECIMAL_PATTERN if signed else UNSIGNED_DECIMAL_PATTERN),
        text.try_cast("double"),
    )


def has_fields(line: Column, separator: str, count: int) -> Column:
    """Check whether the line has at least `count` fields, ignoring trailing empty ones."""
    escaped_sep = re.escape(separator)
    has_enough_fields = line.rlike(
        rf"\A(?>[^{escaped_sep}]*{escaped_sep}){{{count - 1}}}{escaped_sep}*[^{escaped_sep}]"
    )
    return has_enough_fields | (line == "") if count == 1 else has_enough_fields


def get_line_error(line: Column, separator: str, *patterns: str) -> Column:
    """Return null if the leading fields match `patterns` in order, else "short" or "invalid"."""
    escaped_sep = re.escape(separator)
    return (
        when(line.rlike(rf"\A{escaped_sep.join(patterns)}(?:{escaped_sep}|\z)"), None)
        .when(has_fields(line, separator, len(patterns)), "invalid")
        .otherwise("short")
    )


def get_first_fields(line: Column, separator: str, count: int) -> list[Column]:
    """Return the first `count` fields from one shared split. Missing fields are null."""
    fields = split(line, re.escape(separator), count + 1)
    return [get(fields, index) for index in range(count)]


def get_field(line: Column, separator: str, index: int) -> Column:
    """Return the field at `index`, or null if the line has too few fields."""
    return get_first_fields(line, separator, index + 1)[index]


def parse_fields(line: Column, separator: str, schema: str) -> list[Column]:
    """Cast the leading fields to the columns of a DDL schema. Unparseable fields are null."""
    columns = StructType.fromDDL(schema)
    fields = get_first_fields(line, separator, len(columns))
    return [
        field.try_cast(column.dataType).alias(column.name)
        for field, column in zip(fields, columns)
    ]


def strip_ends(text: Column, width: int = 1) -> Column:
    """Remove `width` characters from each end of the text."""
    return substring(text, width + 1, length(text) - 2 * width)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_id_prefix(text: Column, width: int = 1) -> Column:
    """Return an id's first `width` code points as a grouping key, preserving case and spaces."""
    return substring(text, 1, width)
