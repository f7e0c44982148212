"""DuckDB SQL stating the results of the loads and the operational reports."""

from kirana.plans.cleaning_sql import SALES_CTE, customers_cte, products_cte
from kirana.plans.sql_rules import landing

STORE_CTE = f"""
{customers_cte()}, {products_cte()}, {SALES_CTE},
customers AS (
  SELECT row_number() OVER (ORDER BY pos) AS customer_id, first_name, last_name, email, phone, city,
         registration_date
  FROM c_clean),
products AS (
  SELECT row_number() OVER (ORDER BY pos) AS product_id, product_name, category, price, stock_quantity
  FROM p_clean),
cmap AS (
  SELECT f.code, s.customer_id AS customer_key
  FROM (SELECT customer_id AS code, arg_min(email, pos) AS email FROM c_clean GROUP BY customer_id) f
  JOIN customers s ON s.email = f.email),
pmap AS (
  SELECT f.code, s.product_id AS product_key
  FROM (SELECT product_id AS code, arg_max({{'n': product_name, 'c': category}}, pos) AS nc
        FROM p_clean GROUP BY product_id) f
  JOIN products s ON s.product_name IS NOT DISTINCT FROM f.nc.n AND s.category IS NOT DISTINCT FROM f.nc.c),
split AS (
  SELECT transaction_id, customer_id, transaction_date, status, CAST(sum(subtotal) AS DECIMAL(18,2)) AS total
  FROM clean_sales GROUP BY transaction_id, customer_id, transaction_date, status),
orders AS (
  SELECT row_number() OVER (ORDER BY o.transaction_id) AS order_id, m.customer_key AS customer_id,
         o.transaction_date AS order_date, o.total AS total_amount, coalesce(o.status, 'Pending') AS status,
         o.transaction_id
  FROM split o JOIN cmap m ON m.code = o.customer_id),
order_items AS (
  SELECT row_number() OVER (ORDER BY s.pos) AS order_item_id, o.order_id, m.product_key AS product_id,
         CAST(trunc(s.quantity) AS BIGINT) AS quantity, s.unit_price, s.subtotal
  FROM clean_sales s JOIN orders o ON o.transaction_id = s.transaction_id JOIN pmap m ON m.code = s.product_id)
"""

RUN_ETL = f"""
WITH {STORE_CTE}
SELECT order_id, customer_id, order_date, total_amount, status FROM orders
"""

ETL_RERUN_IDEMPOTENT = RUN_ETL

LOAD_ORDERS_ITEMS = f"""
WITH {STORE_CTE}
SELECT order_item_id, order_id, product_id, quantity, unit_price, subtotal FROM order_items
"""

PURCHASE_HISTORY = f"""
WITH {STORE_CTE}
SELECT c.first_name || ' ' || c.last_name AS customer_name, c.email,
       count(DISTINCT o.order_id) AS total_orders, CAST(sum(i.quantity * i.unit_price) AS DOUBLE) AS total_spent
FROM customers c JOIN orders o ON o.customer_id = c.customer_id JOIN order_items i ON i.order_id = o.order_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email
HAVING count(DISTINCT o.order_id) >= 2 AND sum(i.quantity * i.unit_price) > 5000
"""

CATEGORY_SALES = f"""
WITH {STORE_CTE}
SELECT p.category, count(DISTINCT p.product_id) AS num_products, CAST(sum(i.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(i.quantity * i.unit_price) AS DOUBLE) AS total_revenue
FROM products p JOIN order_items i ON i.product_id = p.product_id
GROUP BY p.category HAVING sum(i.quantity * i.unit_price) > 10000
"""

MONTHLY_TREND = f"""
WITH {STORE_CTE},
m AS (
  SELECT month(o.order_date) AS m, strftime(o.order_date, '%B') AS month_name,
         count(DISTINCT o.order_id) AS total_orders, sum(i.quantity * i.unit_price) AS rev
  FROM orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE year(o.order_date) = 2024 GROUP BY 1, 2)
SELECT month_name, total_orders, CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(sum(rev) OVER (ORDER BY m) AS DOUBLE) AS cumulative_revenue
FROM m
"""

CITY_REVENUE = f"""
WITH {STORE_CTE}
SELECT c.city, count(DISTINCT c.customer_id) AS customers, count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(i.quantity * i.unit_price) AS DOUBLE) AS revenue
FROM customers c JOIN orders o ON o.customer_id = c.customer_id JOIN order_items i ON i.order_id = o.order_id
GROUP BY c.city
"""

STATUS_MIX_MONTHLY = f"""
WITH {STORE_CTE}
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, status,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount
FROM orders GROUP BY ALL
"""

CONSTRAINT_AUDIT = f"""
WITH {STORE_CTE}
SELECT 'customers' AS table_name, 'not_null' AS rule, 'first_name' AS columns, count_if(first_name IS NULL) AS violations FROM customers
UNION ALL SELECT 'customers', 'not_null', 'last_name', count_if(last_name IS NULL) FROM customers
UNION ALL SELECT 'customers', 'not_null', 'email', count_if(email IS NULL) FROM customers
UNION ALL SELECT 'products', 'not_null', 'product_name', count_if(product_name IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'category', count_if(category IS NULL) FROM products
UNION ALL SELECT 'products', 'not_null', 'price', count_if(price IS NULL) FROM products
UNION ALL SELECT 'orders', 'not_null', 'customer_id', count_if(customer_id IS NULL) FROM orders
UNION ALL SELECT 'orders', 'not_null', 'order_date', count_if(order_date IS NULL) FROM orders
UNION ALL SELECT 'orders', 'not_null', 'total_amount', count_if(total_amount IS NULL) FROM orders
UNION ALL SELECT 'order_items', 'not_null', 'order_id', count_if(order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'product_id', count_if(product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'quantity', count_if(quantity IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'unit_price', count_if(unit_price IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'not_null', 'subtotal', count_if(subtotal IS NULL) FROM order_items
UNION ALL SELECT 'customers', 'unique', 'email', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM customers GROUP BY email)
UNION ALL SELECT 'products', 'unique', 'product_name,category', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM products GROUP BY product_name, category)
UNION ALL SELECT 'orders', 'references', 'customer_id', count(*)
  FROM orders o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'order_items', 'references', 'order_id', count(*)
  FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'order_items', 'references', 'product_id', count(*)
  FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""


def _two_batches(src: str, cutoff: str) -> str:
    return (
        f"{src}_b1 AS (SELECT * FROM {src} WHERE {landing('file_name')} <= DATE '{cutoff}'),\n"
        f"{src}_b2 AS (SELECT * FROM {src} WHERE NOT coalesce({landing('file_name')} <= DATE '{cutoff}', false))"
    )


LOAD_CUSTOMERS = f"""
WITH {_two_batches('customer_feed', '2023-12-31')},
{customers_cte('customer_feed_b1', 'a')}, {customers_cte('customer_feed_b2', 'b')},
t1 AS (
  SELECT row_number() OVER (ORDER BY pos) AS customer_id, first_name, last_name, email, phone, city,
         registration_date FROM a_clean),
kept AS (
  SELECT t.customer_id, t.first_name, t.last_name, t.email,
         CASE WHEN b.email IS NULL THEN t.phone ELSE b.phone END AS phone,
         CASE WHEN b.email IS NULL THEN t.city ELSE b.city END AS city,
         CASE WHEN b.email IS NULL THEN t.registration_date ELSE b.registration_date END AS registration_date
  FROM t1 t LEFT JOIN b_clean b ON b.email = t.email),
fresh AS (
  SELECT (SELECT coalesce(max(customer_id), 0) FROM t1) + row_number() OVER (ORDER BY pos) AS customer_id,
         first_name, last_name, email, phone, city, registration_date
  FROM b_clean WHERE email NOT IN (SELECT email FROM t1))
SELECT * FROM kept UNION ALL SELECT * FROM fresh
"""

LOAD_PRODUCTS = f"""
WITH {_two_batches('product_feed', '2022-12-31')},
{products_cte('product_feed_b1', 'a')}, {products_cte('product_feed_b2', 'b')},
t1 AS (
  SELECT row_number() OVER (ORDER BY pos) AS product_id, product_name, category, price, stock_quantity
  FROM a_clean),
kept AS (
  SELECT t.product_id, t.product_name, t.category,
         CASE WHEN b.pos IS NULL THEN t.price ELSE b.price END AS price,
         CASE WHEN b.pos IS NULL THEN t.stock_quantity ELSE b.stock_quantity END AS stock_quantity
  FROM t1 t LEFT JOIN b_clean b
    ON b.product_name IS NOT DISTINCT FROM t.product_name AND b.category IS NOT DISTINCT FROM t.category),
fresh AS (
  SELECT (SELECT coalesce(max(product_id), 0) FROM t1) + row_number() OVER (ORDER BY b.pos) AS product_id,
         b.product_name, b.category, b.price, b.stock_quantity
  FROM b_clean b WHERE NOT EXISTS (
    SELECT 1 FROM t1 WHERE t1.product_name IS NOT DISTINCT FROM b.product_name
                       AND t1.category IS NOT DISTINCT FROM b.category))
SELECT * FROM kept UNION ALL SELECT * FROM fresh
"""
