"""DuckDB SQL expressions for parsing the raw formats, used to build the jobs' expected results."""


def split_fields_sql(text: str, separator: str) -> str:
    """Build SQL that splits text into a 1-indexed list of fields, dropping trailing empty ones."""
    return f"string_split(rtrim({text}, {separator}), {separator})"


def parse_integer_sql(text: str, data_type: str = "INTEGER") -> str:
    """Build SQL that casts optionally signed digits to `data_type`, or yields null if invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, rounding its shortest decimal form half up to two places."""
    unrounded = f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE * 100"
    return f"round(({unrounded})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"
