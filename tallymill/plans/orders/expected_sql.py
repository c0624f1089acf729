"""DuckDB SQL that computes the expected results of the order jobs from the input tables."""

from tallymill.functions.expected_sql import split_fields_sql, parse_integer_sql

_AMOUNT_KEYS = "'Price', 'TradeDiscount', 'MRP', 'CouponSaving', 'PromotionSaving'"
_KNOWN_KEYS = f"'ProductId', 'Size', 'Quantity', {_AMOUNT_KEYS}"
# DuckDB accepts trailing commas, NaN and Infinity as valid JSON, so reject them explicitly.
_JSON_OBJECT_EXPR = r"""
CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(line, '"([^"\\]|\\.)*"', '0', 'g'),
                             '(?i),\s*[]}]|nan|inf')
     THEN line::JSON END
"""


def _last_value_sql(key: str) -> str:
    return f"arg_max(value, place) FILTER (key = '{key}')"


def _amount_sql(key: str) -> str:
    return f"coalesce(try_cast({_last_value_sql(key)} AS DOUBLE), 0)"


# Parse each distinct line into `verdicts` (with its reject reason) and `products`.
_PARSED_ORDERS_CTES = rf"""
orders AS (
    SELECT line, object IS NOT NULL AS is_order, object ->> 'SessionId' AS session_id,
           object ->> 'OrderId' AS order_id, object ->> 'UpdatedAt' AS updated_at,
           object ->> 'ListOfProduct' AS list, list[3:-3] AS body
    FROM (SELECT DISTINCT line, {_JSON_OBJECT_EXPR} AS object FROM order_feed)
), records AS (
    SELECT line, generate_subscripts(texts, 1)::INT AS position, unnest(texts) AS record
    FROM (SELECT line, string_split(regexp_replace(body, '(\}},\{{)+$', ''), '}},{{') AS texts
          FROM orders WHERE NOT regexp_full_match(body, '(\}},\{{)+'))
), pairs AS (
    SELECT line, position, place, {split_fields_sql("pair", "'='")} AS parts,
           parts[1] AS key, parts[2] AS value
    FROM (SELECT *, unnest(texts) AS pair, generate_subscripts(texts, 1) AS place
          FROM (SELECT *, {split_fields_sql("record", "','")} AS texts FROM records))
), products AS (
    SELECT line, position, coalesce({_last_value_sql("ProductId")}, '') AS product_id,
           {_amount_sql("Price")} AS price, {_amount_sql("TradeDiscount")} AS trade_discount,
           {_amount_sql("MRP")} AS mrp, coalesce({_last_value_sql("Size")}, '') AS size,
           {_amount_sql("CouponSaving")} AS coupon_saving,
           {_amount_sql("PromotionSaving")} AS promotion_saving,
           coalesce(try_cast({_last_value_sql("Quantity")} AS INTEGER), 0) AS qty,
           bool_or(key IN ({_KNOWN_KEYS}) AND value IS NULL
                OR key IN ({_AMOUNT_KEYS}) AND NOT regexp_full_match(value, '[+-]?\d+(\.\d+)?')
                OR key = 'Quantity' AND {parse_integer_sql("value")} IS NULL) AS bad_value,
           count(DISTINCT key) FILTER (key IN ({_KNOWN_KEYS})) < 8 AS missing_key,
           bool_or(value IS NULL) AS bare_key
    FROM pairs GROUP BY line, position
    UNION ALL
    SELECT line, 1, NULL, 0, 0, 0, NULL, 0, 0, NULL, false, false, false
    FROM orders WHERE list IS NULL
), verdicts AS (
    SELECT line, session_id, order_id, updated_at, CASE
        WHEN NOT is_order THEN 'not_json' WHEN length(list) < 4 THEN 'short_list'
        WHEN bool_or(bad_value) THEN 'bad_value' WHEN bool_or(missing_key) THEN 'missing_key'
        WHEN bool_or(bare_key) THEN 'bare_key' END AS reason,
        coalesce(reason IN ('missing_key', 'bare_key'), true) AS lenient_accepts
    FROM orders LEFT JOIN products USING (line)
    GROUP BY line, session_id, order_id, updated_at, is_order, list
)
"""
_ATTRIBUTE_COLUMNS = (
    "product_id, price, trade_discount, mrp, size, coupon_saving, promotion_saving, qty"
)

ORDER_ITEMS_SQL = f"""
WITH {_PARSED_ORDERS_CTES}
SELECT session_id, order_id, {_ATTRIBUTE_COLUMNS}
FROM order_feed JOIN verdicts USING (line) JOIN products USING (line) WHERE lenient_accepts
"""

STRICT_ORDER_ITEMS_SQL = f"{ORDER_ITEMS_SQL} AND reason IS NULL"

ORDER_REJECTS_SQL = f"""
WITH {_PARSED_ORDERS_CTES}
SELECT line, reason, lenient_accepts
FROM order_feed JOIN verdicts USING (line) WHERE reason IS NOT NULL
"""

_VERSIONS_SQL = """
SELECT *, row_number() OVER own::INT AS version, lead(updated_at) OVER own AS valid_to,
       lead(line) OVER own IS NULL AS is_current
FROM verdicts WHERE lenient_accepts AND order_id IS NOT NULL
WINDOW own AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, line)
"""

CURRENT_ITEMS_SQL = f"""
WITH {_PARSED_ORDERS_CTES}
SELECT order_id, position, session_id, updated_at, {_ATTRIBUTE_COLUMNS}
FROM ({_VERSIONS_SQL}) JOIN products USING (line) WHERE is_current
"""

CHANNEL_SALES_SQL = rf"""
WITH {_PARSED_ORDERS_CTES}, sold AS (
    SELECT line, sum(qty) AS pieces, sum(price * qty) AS revenue FROM products GROUP BY line
)
SELECT if(regexp_full_match(updated_at, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}Z'),
          try_cast(left(updated_at, 10) AS DATE), NULL) AS sales_day,
       line ->> 'Channel' AS channel, count(*) AS order_count,
       coalesce(sum(pieces), 0)::BIGINT AS pieces, coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(try_cast(regexp_extract(line ->> 'ShippingFee', '^[+-]?\d+(\.\d+)?$')
                             AS DOUBLE)), 0) AS shipping_fees
FROM ({_VERSIONS_SQL}) LEFT JOIN sold USING (line) WHERE is_current GROUP BY ALL
"""

ORDER_HISTORY_SQL = f"""
WITH {_PARSED_ORDERS_CTES}, versions AS ({_VERSIONS_SQL}), changes AS (
    SELECT order_id, version, coalesce(sum(qty) FILTER (p.line = v.line), 0) AS held,
           held - lag(held, 1, 0) OVER (PARTITION BY order_id, product_id, size ORDER BY version)
           AS change
    FROM versions v
    LEFT JOIN (SELECT order_id, products.* FROM versions JOIN products USING (line)) p
    USING (order_id) GROUP BY order_id, version, product_id, size
)
SELECT order_id, version, updated_at AS valid_from, valid_to, is_current,
       sum(held)::BIGINT AS pieces, sum(greatest(change, 0))::BIGINT AS pieces_added,
       sum(greatest(-change, 0))::BIGINT AS pieces_removed
FROM versions JOIN changes USING (order_id, version) GROUP BY ALL
"""

FEED_FIELDS_SQL = f"""
WITH kinds AS (
    SELECT key AS field, type <> 'NULL' AS is_filled, CASE
        WHEN type IN ('BIGINT', 'UBIGINT') THEN 'long' WHEN type = 'OBJECT' THEN 'struct'
        WHEN type IN ('DOUBLE', 'BOOLEAN', 'ARRAY') THEN lower(type)
        WHEN type = 'VARCHAR' AND value::VARCHAR <> '""' THEN 'string' END AS seen
    FROM (SELECT {_JSON_OBJECT_EXPR} AS object FROM order_feed), json_each(object)
)
SELECT field, CASE WHEN count(DISTINCT seen) = 1 THEN min(seen)
                   WHEN bool_and(seen IN ('long', 'double')) THEN 'double'
                   ELSE 'string' END AS kind,
       count(*) FILTER (is_filled) AS filled
FROM kinds GROUP BY field
"""

ORDER_TOTALS_SQL = f"""
SELECT order_id, count(product_id) AS products, sum(n)::BIGINT AS pieces,
       sum(n * mrp) AS list_value,
       sum(n * price) AS paid, sum(n * trade_discount) AS trade_savings,
       sum(n * coupon_saving) AS coupon_savings, sum(n * promotion_saving) AS promotion_savings,
       count(*) FILTER (abs(price - (mrp - trade_discount - coupon_saving - promotion_saving))
                        > 0.005) AS mispriced
FROM (SELECT *, coalesce(qty, 0) AS n FROM ({CURRENT_ITEMS_SQL})) GROUP BY order_id
"""

PRODUCT_ROLLUP_SQL = f"""
SELECT CASE grouping(product_id, size) WHEN 0 THEN 'size' WHEN 1 THEN 'product' ELSE 'total' END
       AS level, product_id, size, count(DISTINCT order_id) AS order_count,
       sum(qty)::BIGINT AS pieces, sum(price * qty) AS revenue
FROM ({CURRENT_ITEMS_SQL}) WHERE product_id IS NOT NULL
GROUP BY ROLLUP (product_id, size) HAVING count(*) > 0
"""

FREQUENT_SETS_SQL = f"""
WITH members AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n, count(*) OVER (PARTITION BY id) / n AS share
    FROM (SELECT DISTINCT order_id, product_id AS id FROM ({CURRENT_ITEMS_SQL})
          WHERE product_id <> '')
), sets AS (
    SELECT a.id || ',' || b.id AS products, 2 AS set_size, a.n, a.share * b.share AS by_chance
    FROM members a JOIN members b USING (order_id) WHERE a.id < b.id
    UNION ALL
    SELECT a.id || ',' || b.id || ',' || c.id, 3, a.n, a.share * b.share * c.share
    FROM members a JOIN members b USING (order_id) JOIN members c USING (order_id)
    WHERE a.id < b.id AND b.id < c.id
)
SELECT products, set_size, count(*) AS baskets, count(*) / n / by_chance AS lift
FROM sets GROUP BY products, set_size, n, by_chance HAVING count(*) >= greatest(5, n / 1000)
"""
