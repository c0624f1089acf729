"""Parse access log lines into typed request records.

Lines are split on single spaces. A valid request has a URL field and starts with a valid timestamp.
Fields shifted by consecutive spaces are not realigned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, substr, substring_index, when

from tallymill.functions.fields import (
    get_first_fields,
    has_fields,
    parse_decimal,
    parse_int,
)
from tallymill.functions.times import parse_timestamp_micros, utc_day
from tallymill.functions.urls import strip_extension, url_endpoint

SEPARATOR = " "

# Zero-based field indexes in a log line.
TIME_FIELD = 0
BALANCER_FIELD = 1
CLIENT_FIELD = 2
BACKEND_SECONDS_FIELD = 5
STATUS_FIELD = 7
SENT_BYTES_FIELD = 10
VERB_FIELD = 11
URL_FIELD = 12

REQUESTS_SCHEMA = (
    "request_time timestamp, request_day date, balancer string, client string, status int, "
    "sent_bytes int, backend_seconds double, verb string, url string, endpoint string, "
    "method string"
)


def has_url(url_field: int = URL_FIELD) -> Column:
    """Check whether `line` has enough fields to contain a URL."""
    return has_fields(col("line"), SEPARATOR, url_field + 1)


def request_fault() -> Column:
    """Return the reject reason for `line` ("short" or "invalid"), or null for a valid request."""
    request_time = parse_timestamp_micros(substring_index("line", SEPARATOR, 1))
    return when(~has_url(), "short").when(request_time.isNull(), "invalid")


def requests(lines: DataFrame) -> DataFrame:
    """Parse valid log lines into typed rows, preserving input columns other than `line`."""
    fields = get_first_fields(col("line"), SEPARATOR, URL_FIELD + 1)
    request_time = fields[TIME_FIELD].try_cast("timestamp_ltz")
    verb, url = fields[VERB_FIELD], fields[URL_FIELD]
    columns = {
        "request_time": request_time,
        "request_day": utc_day(request_time),
        "balancer": fields[BALANCER_FIELD],
        "client": substring_index(fields[CLIENT_FIELD], ":", 1),
        "status": parse_int(fields[STATUS_FIELD]),
        "sent_bytes": parse_int(fields[SENT_BYTES_FIELD]),
        "backend_seconds": parse_decimal(fields[BACKEND_SECONDS_FIELD], signed=False),
        "verb": when(verb.startswith('"'), substr(verb, lit(2))).otherwise(verb),
        "url": url,
        "endpoint": url_endpoint(url),
        "method": strip_extension(url_endpoint(url)),
    }
    return lines.filter(request_fault().isNull()).withColumns(columns).drop("line")


def is_server_error() -> Column:
    """Check whether a request has a 5xx status; null if the status is unknown."""
    return col("status").between(500, 599)
