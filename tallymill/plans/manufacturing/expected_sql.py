"""DuckDB SQL queries that compute the expected manufacturing job results from the input tables."""

from tallymill.functions.expected_sql import percent_sql

_MAP_ENTRY_PATTERN = r""" *("[^"''\\,:]*"|''[^"''\\,:]*'') *: *[+-]?[0-9]+ *"""


def _extract_names_sql(item_map: str) -> str:
    return f"""regexp_extract_all({item_map}, '["'']([^"'',:]*)["'']', 1)"""


def _extract_counts_sql(item_map: str) -> str:
    return (
        f"try_cast(regexp_extract_all({item_map}, ': *([+-]?[0-9]+)', 1) AS INTEGER[])"
    )


def _is_well_formed_sql(item_map: str) -> str:
    format_check = rf"regexp_full_match({item_map}, '\{{({_MAP_ENTRY_PATTERN}(,{_MAP_ENTRY_PATTERN})*| *)\}}')"
    return f"coalesce({format_check} AND list_count({_extract_counts_sql(item_map)}) = len({_extract_counts_sql(item_map)}), false)"


_VALIDATED_LOGS_SQL = f"""
SELECT *, CASE
    WHEN NOT {_is_well_formed_sql("items_produced")} THEN 'bad_produced'
    WHEN NOT {_is_well_formed_sql("items_discarded")} THEN 'bad_discarded'
    WHEN list_has_any(names, ['scissor', 'paper', 'rock'][len(discards) + 1:])
        THEN 'too_few_discards' END AS reason
FROM (SELECT *, {_extract_names_sql("items_produced")} AS names, {_extract_counts_sql("items_produced")} AS counts,
             {_extract_names_sql("items_discarded")} AS discard_names, {_extract_counts_sql("items_discarded")} AS discards
      FROM production_logs)
"""

SALE_LINES_SQL = f"""
SELECT invoice_id, customer_id, unnest({_extract_names_sql("items_summary")}) AS item,
       unnest({_extract_counts_sql("items_summary")}) AS quantity, batch_id
FROM invoices WHERE {_is_well_formed_sql("items_summary")}
"""

PRODUCTION_LINES_SQL = f"""
SELECT production_unit_id, batch_id, item, produced_count,
       coalesce(discards[list_position(['scissor', 'paper', 'rock'], item)], 0) AS discarded_count,
       coalesce(discards[-list_position(list_reverse(discard_names), item)], 0) AS discarded_by_name
FROM (SELECT *, unnest(names) AS item, unnest(counts) AS produced_count
      FROM ({_VALIDATED_LOGS_SQL}) WHERE reason IS NULL)
"""

COMPLAINT_MATCHES_SQL = f"""
SELECT s.invoice_id, item, customer_id, batch_id, quantity
FROM ({SALE_LINES_SQL}) s JOIN complaints c ON s.invoice_id = c.invoice_id AND item = defective_item
"""

_FLAGGED_SALES_SQL = f"""
SELECT *, EXISTS (FROM complaints c WHERE c.invoice_id = s.invoice_id AND defective_item = item)
       AS complained
FROM ({SALE_LINES_SQL}) s
"""

COMPLAINED_QUANTITY_SQL = f"""
SELECT batch_id, item, sum(quantity)::BIGINT AS complaints_count
FROM ({COMPLAINT_MATCHES_SQL}) GROUP BY ALL
"""

BATCH_TOTALS_SQL = f"""
SELECT production_unit_id, batch_id, item, sum(produced_count)::BIGINT AS produced_counts,
       sum(discarded_count)::BIGINT AS discarded_counts
FROM ({PRODUCTION_LINES_SQL}) GROUP BY ALL
"""

FIRST_BATCHES_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_id NULLS FIRST, production_unit_id NULLS FIRST, item)::INT
       AS position, batch_id, production_unit_id, item, produced_counts, discarded_counts
FROM ({BATCH_TOTALS_SQL}) QUALIFY position <= 20
"""

BATCH_QUALITY_SQL = f"""
SELECT * FROM ({BATCH_TOTALS_SQL}) LEFT JOIN ({COMPLAINED_QUANTITY_SQL}) USING (batch_id, item)
"""

DEFECT_LEDGER_SQL = f"""
SELECT production_unit_id, item, sum(produced_counts)::BIGINT AS produced_total,
       sum(discarded_counts)::BIGINT AS discarded_by_qa,
       sum(coalesce(complaints_count, 0))::BIGINT AS complaints_by_cust,
       sum(discarded_counts + coalesce(complaints_count, 0))::BIGINT AS discarded_total
FROM ({BATCH_QUALITY_SQL}) GROUP BY ALL
"""

DEFECT_RATES_SQL = f"""
SELECT production_unit_id, item AS items,
       {percent_sql("discarded_total", "produced_total")} AS defect_percent
FROM ({DEFECT_LEDGER_SQL}) ORDER BY production_unit_id NULLS FIRST, items
"""

QA_DETECTION_SQL = f"""
SELECT production_unit_id,
       {percent_sql("sum(discarded_by_qa)", "sum(discarded_total)")}
       AS percent_detected_defects_by_qa
FROM ({DEFECT_LEDGER_SQL}) GROUP BY ALL ORDER BY production_unit_id NULLS FIRST
"""

GROUP_COMPLAINTS_SQL = f"""
SELECT left(customer_id, 1) AS customer_group, count(*) AS number_of_complaints
FROM ({COMPLAINT_MATCHES_SQL}) GROUP BY ALL
"""

GROUP_PURCHASES_SQL = f"""
SELECT left(customer_id, 1) AS customer_group, item, sum(quantity)::BIGINT AS item_bought
FROM ({SALE_LINES_SQL}) GROUP BY ALL
"""

GROUP_ITEMS_SQL = f"""
SELECT customer_group, item, number_of_complaints, item_bought
FROM ({GROUP_COMPLAINTS_SQL}) JOIN ({GROUP_PURCHASES_SQL}) USING (customer_group)
"""

CUSTOMER_GROUPS_SQL = f"""
SELECT customer_group, max(number_of_complaints) FILTER (item = 'paper') AS number_of_complaints,
       max(item_bought) FILTER (item = 'rock') AS rocks_bought,
       max(item_bought) FILTER (item = 'paper') AS paper_bought,
       max(item_bought) FILTER (item = 'scissor') AS scissor_bought
FROM ({GROUP_ITEMS_SQL}) GROUP BY ALL ORDER BY customer_group
"""

STAGE_COUNTS_SQL = f"""
WITH made AS ({PRODUCTION_LINES_SQL})
SELECT (SELECT count(*) FROM complaints) AS complaint_rows,
       (SELECT count(*) FROM (SELECT DISTINCT production_unit_id FROM made)) AS units,
       (SELECT count(*) FROM (SELECT DISTINCT production_unit_id, item FROM made)) AS unit_items,
       (SELECT count(*) FROM ({BATCH_TOTALS_SQL})) AS unit_batch_items,
       (SELECT count(*) FROM ({COMPLAINED_QUANTITY_SQL})) AS complained_batch_items,
       (SELECT count(*) FROM ({DEFECT_RATES_SQL})) AS report1_rows,
       (SELECT count(*) FROM ({QA_DETECTION_SQL})) AS report3_rows
"""

INPUT_REJECTS_SQL = f"""
SELECT 'invoices' AS source, invoice_id, NULL AS production_unit_id, batch_id,
       'bad_summary' AS reason, items_summary AS raw_text
FROM invoices WHERE NOT {_is_well_formed_sql("items_summary")}
UNION ALL
SELECT 'production_logs', NULL, production_unit_id, batch_id, reason,
       if(reason = 'bad_produced', items_produced, items_discarded)
FROM ({_VALIDATED_LOGS_SQL}) WHERE reason IS NOT NULL
"""

UNMATCHED_COMPLAINTS_SQL = f"""
WITH sold AS ({SALE_LINES_SQL}), made AS ({PRODUCTION_LINES_SQL})
SELECT * FROM (
    SELECT invoice_id, defective_item, CASE
        WHEN invoice_id IS NULL OR defective_item IS NULL THEN 'missing_field'
        WHEN NOT EXISTS (FROM invoices WHERE invoice_id = c.invoice_id) THEN 'unknown_invoice'
        WHEN NOT EXISTS (FROM invoices WHERE invoice_id = c.invoice_id
                         AND {_is_well_formed_sql("items_summary")}) THEN 'malformed_invoice'
        WHEN NOT EXISTS (FROM sold WHERE invoice_id = c.invoice_id AND item = defective_item)
            THEN 'item_not_on_invoice'
        WHEN NOT EXISTS (FROM sold JOIN made USING (batch_id, item)
                         WHERE invoice_id = c.invoice_id AND item = defective_item)
            THEN 'unknown_batch' END AS reason, complaint_rows
    FROM (SELECT invoice_id, defective_item, count(*) AS complaint_rows
          FROM complaints GROUP BY ALL) c)
WHERE reason IS NOT NULL
"""

DISCARD_ORDER_CONFLICTS_SQL = f"""
SELECT production_unit_id, item,
       count(*) FILTER (discarded_count <> discarded_by_name) AS differing_lines,
       sum(discarded_count)::BIGINT AS by_position, sum(discarded_by_name)::BIGINT AS by_name
FROM ({PRODUCTION_LINES_SQL}) GROUP BY ALL HAVING differing_lines > 0
"""

CORRECTED_DEFECT_RATES_SQL = f"""
WITH made AS (
    SELECT production_unit_id, batch_id, item, sum(produced_count) AS pieces_made,
           sum(discarded_by_name) AS thrown_out,
           count(*) OVER (PARTITION BY batch_id, item) AS units
    FROM ({PRODUCTION_LINES_SQL}) GROUP BY 1, 2, 3
), charged AS (
    SELECT batch_id, item, sum(quantity) AS pieces FROM ({_FLAGGED_SALES_SQL})
    WHERE complained GROUP BY ALL
)
SELECT *, (discarded + complained) / nullif(produced, 0) * 100 AS defect_percent
FROM (SELECT production_unit_id, item, sum(pieces_made)::BIGINT AS produced,
             sum(thrown_out)::BIGINT AS discarded, coalesce(sum(pieces / units), 0) AS complained
      FROM made LEFT JOIN charged USING (batch_id, item) GROUP BY ALL)
"""

WORST_UNITS_SQL = f"""
SELECT items AS item,
       row_number() OVER (PARTITION BY items ORDER BY defect_percent DESC, production_unit_id)::INT
       AS position, production_unit_id, defect_percent, percent_detected_defects_by_qa
FROM ({DEFECT_RATES_SQL}) JOIN ({QA_DETECTION_SQL}) USING (production_unit_id)
WHERE defect_percent IS NOT NULL QUALIFY position <= 10
"""

DEFECT_COSTS_SQL = f"""
SELECT production_unit_id, sum(discarded_by_qa * cents)::BIGINT AS discard_cents,
       sum(complaints_by_cust * cents)::BIGINT AS complaint_cents
FROM ({DEFECT_LEDGER_SQL})
JOIN (VALUES ('rock', 300), ('paper', 50), ('scissor', 700)) prices(item, cents) USING (item)
GROUP BY ALL
"""

LINKED_UNITS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.production_unit_id AS unit, b.production_unit_id AS neighbour
    FROM production_logs a JOIN production_logs b USING (batch_id)
    WHERE a.production_unit_id <> b.production_unit_id
), reach(origin, unit) AS (
    SELECT production_unit_id, production_unit_id FROM production_logs
    WHERE production_unit_id IS NOT NULL
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (unit)
)
SELECT origin AS production_unit_id, min(unit) AS group_id, count(*) AS group_size
FROM reach GROUP BY ALL
"""

EXACT_CUSTOMER_REACH_SQL = f"""
SELECT production_unit_id, count(DISTINCT batch_id) AS batches,
       count(DISTINCT customer_id) AS customers
FROM ({PRODUCTION_LINES_SQL}) LEFT JOIN ({SALE_LINES_SQL}) USING (batch_id, item)
WHERE production_unit_id IS NOT NULL GROUP BY ALL
"""

_BATCH_PRODUCTION_SQL = f"""
SELECT batch_id, item, sum(produced_count)::BIGINT AS made,
       sum(discarded_count)::BIGINT AS thrown_out
FROM ({PRODUCTION_LINES_SQL}) GROUP BY ALL
"""

STOCK_BALANCE_SQL = f"""
SELECT batch_id, item, coalesce(made, 0) AS produced, coalesce(thrown_out, 0) AS discarded,
       coalesce(pieces, 0) AS sold, produced - discarded - sold AS balance,
       made IS NOT NULL AS logged
FROM ({_BATCH_PRODUCTION_SQL})
FULL JOIN (SELECT batch_id, item, sum(quantity)::BIGINT AS pieces
           FROM ({SALE_LINES_SQL}) GROUP BY ALL) USING (batch_id, item)
WHERE batch_id IS NOT NULL
"""

RECALL_LIST_SQL = f"""
WITH recalled AS (
    SELECT batch_id, item, (thrown_out + coalesce(complaints_count, 0)) / made AS defect_share
    FROM ({_BATCH_PRODUCTION_SQL}) LEFT JOIN ({COMPLAINED_QUANTITY_SQL}) USING (batch_id, item)
    WHERE made > 0 AND 4 * (thrown_out + coalesce(complaints_count, 0)) > made
)
SELECT batch_id, item, customer_id, sum(quantity)::BIGINT AS quantity, defect_share
FROM ({SALE_LINES_SQL}) JOIN recalled USING (batch_id, item)
WHERE customer_id IS NOT NULL GROUP BY ALL
"""

COMPLAINT_RATES_SQL = f"""
SELECT *, complained_lines / sale_line_count AS complaint_rate,
       sum(complained_lines) OVER peers / sum(sale_line_count) OVER peers AS group_rate
FROM (SELECT customer_id, left(customer_id, 1) AS customer_group, count(*) AS sale_line_count,
             count(*) FILTER (complained) AS complained_lines
      FROM ({_FLAGGED_SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY ALL)
WINDOW peers AS (PARTITION BY customer_group)
"""

RECONCILIATION_SQL = f"""
WITH matched AS ({COMPLAINT_MATCHES_SQL}), parts AS (
    SELECT item, produced_total AS produced, NULL AS discards_logged,
           discarded_by_qa AS discards_reported FROM ({DEFECT_LEDGER_SQL})
    UNION ALL BY NAME
    SELECT unnest(discard_names) AS item, unnest(discards) AS discards_logged
    FROM ({_VALIDATED_LOGS_SQL}) WHERE reason IS NULL
    UNION ALL BY NAME
    SELECT item, quantity AS sold FROM ({SALE_LINES_SQL})
    UNION ALL BY NAME
    SELECT item, item_bought AS sold_reported FROM ({GROUP_ITEMS_SQL})
    WHERE item IN ('rock', 'paper', 'scissor')
    UNION ALL BY NAME
    SELECT item, 1 AS matches,
           (left(customer_id, 1) IN (SELECT customer_group FROM ({CUSTOMER_GROUPS_SQL})
                                     WHERE number_of_complaints > 0))::INT AS matches_reported,
           quantity AS complained,
           if(EXISTS (FROM ({PRODUCTION_LINES_SQL}) p WHERE p.batch_id = m.batch_id
                      AND p.item = m.item), 0, quantity) AS complained_lost
    FROM matched m
    UNION ALL BY NAME
    SELECT item, complaints_by_cust AS charged FROM ({DEFECT_LEDGER_SQL})
)
SELECT item, coalesce(sum(COLUMNS(* EXCLUDE item)), 0)::BIGINT FROM parts GROUP BY item
"""
