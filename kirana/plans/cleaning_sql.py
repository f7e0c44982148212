"""DuckDB SQL stating the results of the cleaning jobs.

The building blocks are common table expressions, so the sales statements
can validate against the cleaned masters exactly as the jobs do.
"""

from kirana.plans.sql_rules import blank, category, date, dec, landing, phone, trim

DOMAIN = "store.example"

def customers_cte(src: str = "customer_feed", p: str = "c") -> str:
    return f"""
{p}_std AS (
  SELECT customer_id, {trim('first_name')} AS first_name, {trim('last_name')} AS last_name, email,
         {phone(trim('phone'))} AS phone, {trim('city')} AS city,
         {date('registration_date')} AS registration_date, file_name, line_no
  FROM {src}),
{p}_dedup AS (
  SELECT customer_id, first_name, last_name, email, phone, city, registration_date,
         min({{'f': file_name, 'l': line_no}}) AS pos, max({{'f': file_name, 'l': line_no}}) AS last_pos
  FROM {p}_std GROUP BY ALL),
{p}_pos AS (
  SELECT file_name, line_no, count(*) AS n FROM {src} GROUP BY ALL),
{p}_before AS (
  SELECT file_name, line_no,
         coalesce(sum(n) OVER (ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rb
  FROM {p}_pos),
{p}_filled AS (
  SELECT d.customer_id, d.first_name, d.last_name,
         {trim(f"CASE WHEN {blank('d.email')} THEN CASE WHEN NOT {blank('d.customer_id')} THEN 'unknown+' || {trim('d.customer_id')} || '@{DOMAIN}' ELSE 'unknown+row' || CAST(b.rb AS VARCHAR) || '@{DOMAIN}' END ELSE d.email END")} AS email,
         d.phone, d.city, d.registration_date, d.pos, d.last_pos
  FROM {p}_dedup d JOIN {p}_before b ON b.file_name = d.pos.f AND b.line_no = d.pos.l),
{p}_clean AS (
  SELECT * FROM {p}_filled QUALIFY row_number() OVER (PARTITION BY email ORDER BY pos) = 1)
"""

def products_cte(src: str = "product_feed", p: str = "p") -> str:
    return f"""
{p}_std AS (
  SELECT product_id, {trim('product_name')} AS product_name, {category('category')} AS category,
         {dec('price')} AS price, {dec('stock_quantity')} AS stock, file_name, line_no
  FROM {src}),
{p}_med AS (SELECT category, median(CAST(price AS DOUBLE)) AS med FROM {p}_std GROUP BY category),
{p}_all AS (SELECT median(CAST(price AS DOUBLE)) AS med FROM {p}_std),
{p}_imputed AS (
  SELECT s.product_id, s.product_name, s.category,
         coalesce(s.price, CAST(m.med AS DECIMAL(18,4)), CAST(a.med AS DECIMAL(18,4))) AS price,
         coalesce(CAST(trunc(s.stock) AS BIGINT), 0) AS stock_quantity,
         {{'f': s.file_name, 'l': s.line_no}} AS pos
  FROM {p}_std s LEFT JOIN {p}_med m ON m.category = s.category, {p}_all a),
{p}_clean AS (
  SELECT * FROM {p}_imputed QUALIFY row_number() OVER (PARTITION BY product_name, category ORDER BY pos) = 1)
"""

def sales_cte(keys: str = "transaction_id") -> str:
    """Cleaned sales with the first line per ``keys``."""
    return f"""
s_std AS (
  SELECT {trim('transaction_id')} AS transaction_id, {trim('customer_id')} AS customer_id,
         {trim('product_id')} AS product_id, {dec('quantity')} AS quantity, {dec('unit_price')} AS unit_price,
         transaction_date, {trim('status')} AS status, file_name, line_no
  FROM sales_feed),
s_pos AS (
  SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status,
         file_name, line_no, count(*) AS copies
  FROM s_std GROUP BY ALL),
s_exact AS (
  SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status,
         min({{'f': file_name, 'l': line_no}}) AS pos
  FROM s_pos GROUP BY ALL),
s_first AS (
  SELECT * FROM s_exact QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY pos) = 1),
s_checked AS (
  SELECT f.*, {date('f.transaction_date')} AS sale_date,
         CASE WHEN f.transaction_id IS NULL THEN 'missing_transaction_id'
              WHEN c.customer_id IS NULL THEN 'unknown_customer'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN {date('f.transaction_date')} IS NULL THEN 'bad_date'
              WHEN f.quantity IS NULL THEN 'bad_quantity'
              WHEN f.unit_price IS NULL THEN 'bad_price' END AS reason
  FROM s_first f
  LEFT JOIN (SELECT DISTINCT customer_id FROM c_clean WHERE customer_id IS NOT NULL) c
    ON c.customer_id = f.customer_id
  LEFT JOIN (SELECT DISTINCT product_id FROM p_clean WHERE product_id IS NOT NULL) p
    ON p.product_id = f.product_id),
clean_sales AS (
  SELECT transaction_id, customer_id, product_id, quantity, unit_price, sale_date AS transaction_date, status,
         CAST(round_even(quantity * unit_price, 2) AS DECIMAL(18,2)) AS subtotal, pos
  FROM s_checked WHERE reason IS NULL)
"""


SALES_CTE = sales_cte()

CLEAN_CUSTOMERS = f"""
WITH {customers_cte()}
SELECT customer_id, first_name, last_name, email, phone, city, registration_date FROM c_clean
"""

CLEAN_PRODUCTS = f"""
WITH {products_cte()}
SELECT product_id, product_name, category, price, stock_quantity FROM p_clean
"""

CLEAN_SALES = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE}
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status, subtotal
FROM clean_sales
"""

SALES_REJECTS = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE},
tagged AS (
  SELECT s.*, c.reason AS first_reason, c.pos IS NOT NULL AS is_first
  FROM s_pos s LEFT JOIN s_checked c ON c.pos.f = s.file_name AND c.pos.l = s.line_no),
copies AS (SELECT *, unnest(range(1, copies + 1)) AS k FROM tagged)
SELECT file_name, line_no, transaction_id, customer_id, product_id,
       CASE WHEN is_first AND k = 1 THEN first_reason ELSE 'duplicate' END AS reason
FROM copies
WHERE CASE WHEN is_first AND k = 1 THEN first_reason ELSE 'duplicate' END IS NOT NULL
"""

SPLIT_ORDERS = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE}
SELECT transaction_id, customer_id, transaction_date AS order_date, status,
       CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_amount
FROM clean_sales GROUP BY transaction_id, customer_id, transaction_date, status
"""

STREAM_DAILY_REVENUE = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE}
SELECT transaction_date AS day, count(*) AS lines, CAST(sum(subtotal) AS DECIMAL(28,2)) AS revenue
FROM clean_sales
WHERE date_diff('day', transaction_date, {landing('pos.f')}) <= 7
GROUP BY transaction_date
"""

STREAM_LATE_SALES = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE}
SELECT transaction_id, customer_id, product_id, quantity, unit_price, transaction_date, status, subtotal,
       pos.f AS file_name, pos.l AS line_no
FROM clean_sales
WHERE date_diff('day', transaction_date, {landing('pos.f')}) > 7
"""

CUSTOMER_LATEST_ATTRIBUTES = f"""
WITH {customers_cte()}
SELECT f.customer_id, f.first_name, f.last_name, email, l.phone, l.city, l.registration_date
FROM (SELECT email,
             arg_min({{'customer_id': customer_id, 'first_name': first_name, 'last_name': last_name}}, pos) AS f,
             arg_max({{'phone': phone, 'city': city, 'registration_date': registration_date}}, last_pos) AS l
      FROM c_filled GROUP BY email)
"""

RECOVERED_SALES = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE},
c_rows AS (
  SELECT customer_id AS code, email, pos, 0 AS rank FROM c_clean
  UNION ALL SELECT {trim('customer_id')}, email, pos, 1 FROM c_filled),
c_map AS (
  SELECT code, email FROM c_rows WHERE NOT {blank('code')}
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY rank, pos) = 1),
p_rows AS (
  SELECT product_id AS code, product_name, category, pos, 0 AS rank FROM p_clean
  UNION ALL SELECT {trim('product_id')}, product_name, category, pos, 1 FROM p_imputed),
p_map AS (
  SELECT code, product_name, category FROM p_rows WHERE NOT {blank('code')}
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY rank, pos DESC) = 1)
SELECT s.transaction_id, c.email, p.product_name, p.category, s.quantity, s.unit_price, s.sale_date AS transaction_date,
       CAST(round_even(s.quantity * s.unit_price, 2) AS DECIMAL(18,2)) AS subtotal
FROM s_checked s JOIN c_map c ON c.code = s.customer_id JOIN p_map p ON p.code = s.product_id
WHERE s.reason IN ('unknown_customer', 'unknown_product')
  AND s.sale_date IS NOT NULL AND s.quantity IS NOT NULL AND s.unit_price IS NOT NULL
"""

MULTI_LINE_ORDERS = f"""
WITH {customers_cte()}, {products_cte()}, {sales_cte("transaction_id, product_id")}
SELECT transaction_id, customer_id, transaction_date AS order_date, status, count(*) AS items,
       CAST(sum(subtotal) AS DECIMAL(18,2)) AS total_amount
FROM clean_sales GROUP BY transaction_id, customer_id, transaction_date, status
"""

PRICE_REALIZATION = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE},
list_prices AS (
  SELECT {trim('product_id')} AS product_id, {dec('price')} AS price, file_name, line_no, {landing('file_name')} AS day
  FROM product_feed WHERE NOT {blank('product_id')} AND {dec('price')} IS NOT NULL),
in_force AS (
  SELECT s.transaction_id, arg_max(l.price, {{'f': l.file_name, 'l': l.line_no}}) FILTER (WHERE l.day <= s.transaction_date) AS price,
         arg_min(l.price, {{'f': l.file_name, 'l': l.line_no}}) AS first_price
  FROM clean_sales s JOIN list_prices l USING (product_id) GROUP BY s.transaction_id),
category AS (SELECT product_id, arg_max(category, pos) AS category FROM p_clean GROUP BY product_id),
priced AS (
  SELECT date_trunc('month', s.transaction_date) AS month, c.category, s.subtotal, s.quantity, coalesce(i.price, i.first_price) AS price
  FROM clean_sales s LEFT JOIN in_force i USING (transaction_id) LEFT JOIN category c ON c.product_id = s.product_id),
sums AS (
  SELECT CAST(month AS DATE) AS month, category, count(price) AS lines, count(*) - count(price) AS unpriced_lines,
         CAST(coalesce(sum(subtotal) FILTER (WHERE price IS NOT NULL), 0) AS DECIMAL(28,2)) AS paid,
         CAST(round_even(coalesce(sum(quantity * price), 0), 2) AS DECIMAL(28,2)) AS list_value
  FROM priced GROUP BY ALL)
SELECT *, CASE WHEN list_value <> 0 THEN 1 - CAST(paid AS DOUBLE) / CAST(list_value AS DOUBLE) END AS discount_rate FROM sums
"""

STOCK_COVER = f"""
WITH {customers_cte()}, {products_cte()}, {SALES_CTE},
counted AS (
  SELECT {trim('product_id')} AS product_id, CAST(trunc({dec('stock_quantity')}) AS BIGINT) AS stock, {landing('file_name')} AS counted_on
  FROM product_feed WHERE NOT {blank('product_id')} AND {dec('stock_quantity')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {trim('product_id')} ORDER BY file_name DESC, line_no DESC) = 1),
sold AS (
  SELECT c.product_id, c.counted_on, c.stock,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.transaction_date > c.counted_on), 0) AS DECIMAL(28,4)) AS sold_since,
         CAST(coalesce(sum(s.quantity) FILTER (WHERE s.transaction_date > DATE '2024-12-31' - 90), 0) AS DOUBLE) / 90 AS daily_sales
  FROM counted c LEFT JOIN clean_sales s
    ON s.product_id = c.product_id AND s.transaction_date <= DATE '2024-12-31' AND coalesce(lower(s.status), '') <> 'cancelled'
  GROUP BY ALL)
SELECT product_id, counted_on, stock, sold_since, CAST(stock - sold_since AS DECIMAL(28,4)) AS stock_left, daily_sales,
       CASE WHEN daily_sales <= 0 THEN NULL WHEN stock < sold_since THEN 0 ELSE CAST(stock - sold_since AS DOUBLE) / daily_sales END AS days_left
FROM sold
"""
