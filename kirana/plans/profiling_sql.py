"""DuckDB SQL stating the results of the feed profiling jobs."""

from kirana.plans.sql_rules import blank, category, date, dec, landing, phone, trim

STANDARD_PHONES = f"""
SELECT raw_phone, {phone(trim('raw_phone'))} AS phone
FROM (SELECT DISTINCT phone AS raw_phone FROM customer_feed)
"""

STANDARD_DATES = f"""
SELECT raw_value, {date('raw_value')} AS date
FROM (SELECT registration_date AS raw_value FROM customer_feed
      UNION SELECT transaction_date FROM sales_feed)
"""

CANONICAL_CATEGORIES = f"""
SELECT raw_category, {category('raw_category')} AS category
FROM (SELECT DISTINCT category AS raw_category FROM product_feed)
"""

PARSE_AMOUNTS = f"""
SELECT raw_value, {dec('raw_value')} AS value
FROM (SELECT price AS raw_value FROM product_feed
      UNION SELECT stock_quantity FROM product_feed
      UNION SELECT quantity FROM sales_feed
      UNION SELECT unit_price FROM sales_feed)
"""

CATEGORY_MEDIAN_PRICES = f"""
WITH p AS (SELECT {category('category')} AS category, {dec('price')} AS price FROM product_feed)
SELECT category, CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(18,4)) AS median_price,
       count(price) AS priced_rows, count(*) - count(price) AS missing_rows
FROM p GROUP BY category
UNION ALL
SELECT NULL, CAST(median(CAST(price AS DOUBLE)) AS DECIMAL(18,4)), count(price), count(*) - count(price) FROM p
"""

EXACT_DUPLICATES = """
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status,
       count(*) AS copies,
       min({'f': file_name, 'l': line_no}).f AS first_file,
       min({'f': file_name, 'l': line_no}).l AS first_line
FROM sales_feed
GROUP BY ALL
HAVING count(*) >= 2
"""

SHARED_EMAIL_CUSTOMERS = f"""
WITH p AS (
  SELECT DISTINCT {trim('email')} AS email, {trim('customer_id')} AS id
  FROM customer_feed WHERE NOT {blank('email')} AND NOT {blank('customer_id')}
)
SELECT email, list_sort(list(id)) AS ids, count(*) AS n_ids
FROM p GROUP BY email HAVING count(*) >= 2
"""


def _profile(table: str, cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) - count({c}) AS nulls, "
            f"count_if({c} IS NOT NULL AND {trim(c)} = '') AS blanks, "
            f"count(DISTINCT {c}) AS distinct_values, CAST(max(length({c})) AS INTEGER) AS max_length "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_CUSTOMER = ("customer_id", "first_name", "last_name", "email", "phone", "city", "registration_date")
_PRODUCT = ("product_id", "product_name", "category", "price", "stock_quantity")
_SALES = ("transaction_id", "customer_id", "product_id", "quantity", "unit_price", "transaction_date", "status")

COLUMN_PROFILE = "\nUNION ALL\n".join(
    [_profile("customer_feed", _CUSTOMER), _profile("product_feed", _PRODUCT), _profile("sales_feed", _SALES)]
)

FILE_QUALITY_PROFILE = f"""
SELECT file_name, count(*) AS rows, count(*) - count(DISTINCT line_no) AS relanded,
       count_if({date('transaction_date')} IS NULL) AS bad_date,
       count_if({dec('quantity')} IS NULL) AS bad_quantity,
       count_if({dec('unit_price')} IS NULL) AS bad_price,
       count_if({blank('customer_id')}) AS missing_customer,
       count_if({blank('product_id')}) AS missing_product
FROM sales_feed GROUP BY file_name
"""

LATE_SALES_REPORT = f"""
WITH s AS (SELECT {landing('file_name')} AS landing_date,
                  date_diff('day', {date('transaction_date')}, {landing('file_name')}) AS delay
           FROM sales_feed)
SELECT landing_date, count(*) AS lines, count_if(coalesce(delay > 7, false)) AS late_lines,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM s GROUP BY landing_date
"""

PRODUCT_PRICE_CHANGES = f"""
WITH r AS (
  SELECT DISTINCT {trim('product_id')} AS product_id, file_name, line_no, {dec('price')} AS price
  FROM product_feed WHERE NOT {blank('product_id')} AND {dec('price')} IS NOT NULL
), l AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY file_name, line_no) AS previous_price FROM r
)
SELECT product_id, file_name, line_no, price, previous_price FROM l
WHERE previous_price IS NULL OR price <> previous_price
"""
