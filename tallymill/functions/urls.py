"""Extract request URL components without decoding, trimming or changing case."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    instr,
    lit,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from tallymill.functions.arrays import deduplicate_by_key
from tallymill.functions.fields import get_first_fields


def has_query(url: Column) -> Column:
    """Check whether the URL has a query string, even an empty one."""
    return url.contains("?")


def url_endpoint(url: Column) -> Column:
    """Return the last path segment. The query is stripped first because it may contain slashes."""
    return substring_index(substring_index(url, "?", 1), "/", -1)


def strip_extension(endpoint: Column) -> Column:
    """Return the API method name: the part of the endpoint before the first dot."""
    return substring_index(endpoint, ".", 1)


def query_parameters(url: Column) -> Column:
    """Parse the query string, which must be present, into an array of (`key`, `value`).

    Duplicate parameters take the last value. A value is truncated at a second `=`, and is empty if
    the parameter has no `=`.
    """
    raw_params = array_remove(split(substr(url, instr(url, "?") + 1), "&"), "")

    def parse_param(raw_param: Column) -> Column:
        key, value = get_first_fields(raw_param, "=", 2)
        return struct(key.alias("key"), coalesce(value, lit("")).alias("value"))

    return deduplicate_by_key(transform(raw_params, parse_param))
