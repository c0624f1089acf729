"""DuckDB SQL queries that compute the expected bookstore job results from the input tables."""

_PURCHASE_CUSTOMER_JOIN = "book_purchases JOIN book_customers ON cust_id = customer_id"
_PURCHASE_CUSTOMER_BOOK_JOIN = (
    f"{_PURCHASE_CUSTOMER_JOIN} JOIN books ON isbn = book_isbn"
)
_CUSTOMER_NAME_EXPR = (
    "CASE cust_id WHEN 'C1' THEN 'Featured Customer' ELSE cust_id END AS customer_name"
)

CUSTOMER_PURCHASES_SQL = (
    f"SELECT cust_id, customer_id, price FROM {_PURCHASE_CUSTOMER_JOIN}"
)

PURCHASE_GENRES_SQL = f"SELECT cust_id, customer_id, price, genre, {_CUSTOMER_NAME_EXPR} FROM {_PURCHASE_CUSTOMER_BOOK_JOIN}"

PURCHASE_ADDRESSES_SQL = f"""
SELECT cust_id, customer_id, price, genre, {_CUSTOMER_NAME_EXPR}, address || ' Mumbai' AS full_address
FROM {_PURCHASE_CUSTOMER_BOOK_JOIN} JOIN book_addresses ON customer_key = cust_id || cust_name
"""

COUNTS_BY_ADDRESS_SQL = f"""
SELECT customer_id, price, genre, full_address, count(*) AS purchases
FROM ({PURCHASE_ADDRESSES_SQL}) GROUP BY ALL
"""

JOIN_OUTCOMES_SQL = """
SELECT CASE WHEN cust_id IS NULL THEN 'no_customer' WHEN isbn IS NULL THEN 'no_book'
            WHEN n = 0 THEN 'no_address' WHEN n = 1 THEN 'one_address'
            ELSE 'many_addresses' END AS outcome,
       count(*) AS purchases, coalesce(sum(price), 0)::BIGINT AS revenue,
       sum(if(isbn IS NULL, 0, n))::BIGINT AS joined_rows
FROM (SELECT *, (SELECT count(*) FROM book_addresses WHERE customer_key = cust_id || cust_name) AS n
      FROM book_purchases LEFT JOIN book_customers ON cust_id = customer_id
      LEFT JOIN books ON isbn = book_isbn)
GROUP BY ALL
"""

KEY_COLLISIONS_SQL = """
SELECT *, count(*) OVER (PARTITION BY customer_key) AS customers,
       (SELECT count(*) FROM book_addresses a WHERE a.customer_key = c.customer_key) AS address_rows
FROM (SELECT cust_id, cust_id || cust_name AS customer_key FROM book_customers
      WHERE cust_name IS NOT NULL) c
QUALIFY customers > 1
"""

GENRE_YEARS_SQL = """
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY purchase_year), 0) AS year_share,
       sum(revenue) OVER (PARTITION BY genre ORDER BY purchase_year)::BIGINT AS cumulative_revenue
FROM (SELECT genre, purchase_year, count(*) AS purchases, coalesce(sum(price), 0)::BIGINT AS revenue
      FROM book_purchases JOIN books ON isbn = book_isbn
      WHERE purchase_year IS NOT NULL GROUP BY ALL)
"""

TOP_SPENDERS_SQL = f"""
SELECT shop, genre,
       row_number() OVER (PARTITION BY shop, genre ORDER BY spent DESC, cust_id)::INT AS position,
       cust_id, cust_name, city, spent
FROM (SELECT shop, genre, cust_id, cust_name, city, sum(price)::BIGINT AS spent
      FROM {_PURCHASE_CUSTOMER_BOOK_JOIN} WHERE price IS NOT NULL GROUP BY ALL)
QUALIFY position <= 5
"""

CITY_AND_GENDER_REVENUE_SQL = f"""
SELECT city, gender, count(*) AS purchases, count(DISTINCT cust_id) AS buyers,
       sum(price)::BIGINT AS revenue
FROM {_PURCHASE_CUSTOMER_JOIN} GROUP BY ALL
"""
