"""Infer the schema of a JSON feed and count the non-null values of each field."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    size,
    sort_array,
    when,
)

from tallymill.functions.json_lines import field_kinds


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return each top-level JSON `field` with its type (`kind`) and non-null count (`filled`).

    Type inference ignores nulls and empty strings. A mix of longs and doubles widens to double,
    and any other mix falls back to string. Unlike Spark's built-in inference, this is a single
    aggregation, so a feed with unbounded field names yields rows instead of one huge schema.
    """
    field_type = col("kind")
    observed_types = col("kinds")
    common_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["double", "long"]), "double")
        .otherwise("string")
    )
    return (
        lines.select(inline(field_kinds(col("line"))))
        .groupBy("field")
        .agg(
            sort_array(collect_set(when(field_type != "empty", field_type))).alias(
                "kinds"
            ),
            count(field_type).alias("filled"),
        )
        .select("field", common_type.alias("kind"), "filled")
    )
