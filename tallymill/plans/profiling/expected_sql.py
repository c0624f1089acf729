"""DuckDB SQL that computes the expected results of the profiling jobs from the input tables."""

from tallymill.functions.expected_sql import split_fields_sql
from tallymill.plans.audience.expected_sql import PEOPLE_SQL
from tallymill.plans.ratings.expected_sql import RATINGS_SQL
from tallymill.plans.weblog.expected_sql import REQUESTS_SQL


def _line_quality_sql(
    table: str, separator: str, min_fields: int, valid_rows_sql: str
) -> str:
    return f"""
    SELECT '{table}' AS source, count(*) AS total_lines,
           (SELECT count(*) FROM ({valid_rows_sql})) AS usable_lines,
           count(*) FILTER (len({split_fields_sql("line", separator)}) < {min_fields}) AS short_lines,
           count(*) - count(DISTINCT line) AS repeated_lines
    FROM {table}
    """


LINE_QUALITY_SQL = f"""
SELECT source, total_lines, usable_lines, short_lines,
       total_lines - usable_lines - short_lines AS invalid_lines, repeated_lines
FROM ({_line_quality_sql("access_log", "' '", 13, REQUESTS_SQL)}
      UNION ALL {_line_quality_sql("rating_lines", "chr(9)", 4, RATINGS_SQL)}
      UNION ALL {_line_quality_sql("people_lines", "','", 4, PEOPLE_SQL)})
"""

KEY_SKEW_SQL = """
WITH keys(key_column, key_value) AS (
    SELECT 'invoices.customer_id', customer_id FROM invoices
    UNION ALL SELECT 'invoices.batch_id', batch_id FROM invoices
    UNION ALL SELECT 'complaints.invoice_id', invoice_id::VARCHAR FROM complaints
    UNION ALL SELECT 'book_purchases.customer_id', customer_id FROM book_purchases
    UNION ALL SELECT 'book_purchases.book_isbn', book_isbn FROM book_purchases
    UNION ALL SELECT 'site_visits.user_id', user_id::VARCHAR FROM site_visits
)
SELECT key_column,
       row_number() OVER (PARTITION BY key_column
                          ORDER BY row_count DESC, key_value NULLS FIRST)::INT
       AS position,
       key_value, row_count, row_count / sum(row_count) OVER (PARTITION BY key_column) AS share
FROM (SELECT key_column, key_value, count(*) AS row_count FROM keys GROUP BY ALL)
QUALIFY position <= 10
"""
