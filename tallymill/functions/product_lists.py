"""Parse an order's product list, serialised as a string such as `[{ProductId=a,Price=2.5},{...}]`.

Records are split on `},{`, pairs on `,`, and keys from values on `=`, ignoring anything after a
second `=`. Keys are case-sensitive and not trimmed, and duplicate keys take the last value.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    forall,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring_index,
    when,
)

from tallymill.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    UNSIGNED_DECIMAL_PATTERN,
    matches,
    strip_ends,
)


class Attribute(NamedTuple):
    """Mapping from a product record key to its output column and data type."""

    key: str
    column: str
    type: str


# Product attributes, in output column order.
ATTRIBUTES = (
    Attribute("ProductId", "product_id", "string"),
    Attribute("Price", "price", "double"),
    Attribute("TradeDiscount", "trade_discount", "double"),
    Attribute("MRP", "mrp", "double"),
    Attribute("Size", "size", "string"),
    Attribute("CouponSaving", "coupon_saving", "double"),
    Attribute("PromotionSaving", "promotion_saving", "double"),
    Attribute("Quantity", "qty", "int"),
)
PRODUCT_SCHEMA = ", ".join(
    f"{column} {data_type}" for _, column, data_type in ATTRIBUTES
)

BRACKET_WIDTH = 2
_RECORD_SEPARATOR = r"\},\{"
# The pattern that must follow a key, by data type.
_VALUE_PATTERNS = {
    "string": "=++[^,]",
    "double": f"={DECIMAL_PATTERN}[=,]",
    "int": f"={INTEGER_PATTERN}[=,]",
}
# Stricter patterns whose matches need no further validation, by data type.
_STANDARD_VALUE_PATTERNS = {
    "string": "[^,={}]+",
    "double": UNSIGNED_DECIMAL_PATTERN,
    "int": "[0-9]{1,9}",
}


def _wrap_with_commas(pairs: Column) -> Column:
    """Add leading and trailing commas so that every pair is delimited on both sides."""
    return concat(lit(","), pairs, lit(","))


def split_records(product_list: Column) -> Column:
    """Split a list into record strings, dropping trailing empty ones. `[{}]` yields one record."""
    body = strip_ends(product_list, BRACKET_WIDTH)
    trimmed_body = nullif(
        regexp_replace(body, rf"(?:{_RECORD_SEPARATOR})++\z", ""), lit("")
    )
    cleaned_body = when(body.endswith("},{"), trimmed_body).otherwise(body)
    return coalesce(split(cleaned_body, _RECORD_SEPARATOR), array())


def get_record_value(record: Column, key: str) -> Column:
    """Return the last value of `key` in a record, or an empty string if the key is missing."""
    after_key = substring_index(_wrap_with_commas(record), f",{key}=", -1)
    return substring_index(substring_index(after_key, ",", 1), "=", 1)


def parse_product_columns(record: Column) -> list[Column]:
    """Parse a record into typed columns. Missing keys default to an empty string, 0.0 or 0.

    A null record represents an order with no product list: amounts are 0.0 and other columns null.
    """
    defaults = {"double": lit(0.0), "int": when(record.isNotNull(), 0)}
    columns = []
    for key, column, data_type in ATTRIBUTES:
        value = get_record_value(record, key)
        if data_type in defaults:
            value = coalesce(value.try_cast(data_type), defaults[data_type])
        columns.append(value.alias(column))
    return columns


def is_standard(product_list: Column) -> Column:
    """Check whether every record has exactly the known keys, in order, with standard values.

    This is the fast path for most lists: a match rules out all the errors checked below at a much
    lower cost.
    """
    record_pattern = ",".join(
        f"{key}={_STANDARD_VALUE_PATTERNS[data_type]}"
        for key, _, data_type in ATTRIBUTES
    )
    return matches(
        product_list,
        rf"\[\{{{record_pattern}(?:{_RECORD_SEPARATOR}{record_pattern})*+\}}\]",
    )


def is_too_short(product_list: Column) -> Column:
    """Check whether the string is too short to contain the enclosing brackets."""
    return length(product_list) < 2 * BRACKET_WIDTH


def has_invalid_value(product_list: Column) -> Column:
    """Check whether any occurrence of a known key lacks a value of the expected type."""
    invalid_patterns = []
    for data_type, value_pattern in _VALUE_PATTERNS.items():
        key_pattern = "|".join(
            attribute.key for attribute in ATTRIBUTES if attribute.type == data_type
        )
        invalid_patterns.append(f"(?:{key_pattern})(?=[=,])(?!{value_pattern})")
    pairs = replace(strip_ends(product_list, BRACKET_WIDTH), lit("},{"), lit(","))
    return _wrap_with_commas(pairs).rlike(f",(?:{'|'.join(invalid_patterns)})")


def has_missing_key(product_list: Column) -> Column:
    """Check whether any record is missing a known key."""

    def has_all_keys(record: Column) -> Column:
        return reduce(
            and_,
            (
                _wrap_with_commas(record).contains(f",{key}=")
                for key, _, _ in ATTRIBUTES
            ),
        )

    return ~forall(split_records(product_list), has_all_keys)


def has_key_without_value(product_list: Column) -> Column:
    """Check whether any key, known or unknown, has no value."""
    return exists(
        split_records(product_list),
        lambda record: _wrap_with_commas(rtrim(record, lit(","))).rlike(",[^,=]*=*,"),
    )
