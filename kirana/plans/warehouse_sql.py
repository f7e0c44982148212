"""DuckDB SQL stating the results of the star loads and the star reports.

Surrogate keys are left out where their assignment is open.
"""

STAR_CTE = """
dim_customer AS (
  SELECT customer_id, trim(coalesce(r.first_name, '') || ' ' || coalesce(r.last_name, '')) AS full_name,
         r.email, r.phone, r.city
  FROM (SELECT customer_id,
               arg_max({'first_name': first_name, 'last_name': last_name, 'email': email, 'phone': phone,
                        'city': city}, extracted_at) AS r
        FROM customers_clean WHERE customer_id IS NOT NULL GROUP BY customer_id)),
dim_product AS (
  SELECT product_id, r.name, r.category, CAST(coalesce(r.price, 0) AS DECIMAL(12,2)) AS price,
         coalesce(r.currency, 'INR') AS currency, coalesce(r.active, true) AS active
  FROM (SELECT product_id,
               arg_max({'name': name, 'category': category, 'price': price, 'currency': currency,
                        'active': active}, extracted_at) AS r
        FROM products_clean WHERE product_id IS NOT NULL GROUP BY product_id)),
dim_date AS (
  SELECT d AS date_id, CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         strftime(d, '%B') AS month_name
  FROM (SELECT DISTINCT CAST(sale_ts AS DATE) AS d FROM sales_clean WHERE sale_ts IS NOT NULL)),
latest_sale AS (
  SELECT sale_id, arg_max({'customer_id': customer_id, 'product_id': product_id, 'sale_ts': sale_ts,
                           'quantity': quantity, 'amount': amount}, extracted_at) AS r
  FROM sales_clean WHERE sale_id IS NOT NULL GROUP BY sale_id),
fact_sales AS (
  SELECT sale_id, r.customer_id, r.product_id, CAST(r.sale_ts AS DATE) AS date_id,
         CAST(coalesce(r.quantity, 1) AS DECIMAL(12,2)) AS quantity,
         CAST(coalesce(r.amount, 0) AS DECIMAL(12,2)) AS amount
  FROM latest_sale
  WHERE r.customer_id IS NOT NULL AND r.product_id IS NOT NULL AND r.sale_ts IS NOT NULL)
"""

WAREHOUSE_REFRESH = f"""
WITH {STAR_CTE}
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

SALES_KPIS = f"""
WITH {STAR_CTE}
SELECT CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue, count(DISTINCT sale_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM fact_sales
"""

TOP_CUSTOMERS = f"""
WITH {STAR_CTE}
SELECT f.customer_id, d.full_name, CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_spent
FROM fact_sales f LEFT JOIN dim_customer d ON d.customer_id = f.customer_id
GROUP BY f.customer_id, d.full_name
ORDER BY total_spent DESC, f.customer_id
LIMIT 10
"""

CATEGORY_REVENUE = f"""
WITH {STAR_CTE}
SELECT d.category, count(DISTINCT d.product_id) AS num_products, CAST(sum(f.quantity) AS DECIMAL(22,2)) AS total_qty,
       CAST(sum(f.amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_product d ON d.product_id = f.product_id
GROUP BY d.category
"""

YTD_REVENUE = f"""
WITH {STAR_CTE},
m AS (SELECT d.year, d.month, d.month_name, sum(f.amount) AS rev
      FROM fact_sales f JOIN dim_date d ON d.date_id = f.date_id GROUP BY ALL)
SELECT year, month_name, CAST(rev AS DECIMAL(22,2)) AS monthly_revenue,
       CAST(sum(rev) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(22,2)) AS cumulative_revenue
FROM m
"""

PRICE_BAND_REVENUE = f"""
WITH {STAR_CTE}
SELECT CASE WHEN d.price < 1000 THEN '< 1k' WHEN d.price < 5000 THEN '1k–5k'
            WHEN d.price < 10000 THEN '5k–10k' ELSE '>= 10k' END AS price_band,
       count(DISTINCT d.product_id) AS num_products, CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product d ON d.product_id = f.product_id
GROUP BY 1
"""

DAILY_REVENUE = f"""
WITH {STAR_CTE}
SELECT date_id, count(*) AS sales, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(quantity) AS DECIMAL(22,2)) AS quantity
FROM fact_sales GROUP BY date_id
"""

ROLLING_REVENUE_7D = f"""
WITH {STAR_CTE},
d AS (SELECT date_id, sum(amount) AS rev FROM fact_sales GROUP BY date_id),
cal AS (SELECT CAST(unnest(generate_series(min(date_id), max(date_id), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT c.day, CAST(coalesce(d.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce((SELECT sum(x.rev) FROM d x WHERE x.date_id BETWEEN c.day - 6 AND c.day), 0) AS DECIMAL(22,2))
         AS revenue_7d
FROM cal c LEFT JOIN d ON d.date_id = c.day
"""

QUARTERLY_CATEGORY_REVENUE = f"""
WITH {STAR_CTE}
SELECT dd.year, dd.quarter, p.category, CAST(sum(f.amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(f.quantity) AS DECIMAL(22,2)) AS quantity, count(*) AS sales
FROM fact_sales f JOIN dim_date dd ON dd.date_id = f.date_id LEFT JOIN dim_product p ON p.product_id = f.product_id
GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {STAR_CTE},
r AS (SELECT p.category, f.product_id, p.name, sum(f.amount) AS rev
      FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
      WHERE p.category IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_id) AS rank FROM r)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, name, CAST(rev AS DECIMAL(22,2)) AS revenue
FROM k WHERE rank <= 5
"""

RFM_MEASURES = f"""
WITH {STAR_CTE}
SELECT customer_id, max(date_id) AS last_purchase,
       CAST(date_diff('day', max(date_id), DATE '2025-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT sale_id) AS frequency, CAST(sum(amount) AS DECIMAL(22,2)) AS monetary
FROM fact_sales GROUP BY customer_id
"""

COHORT_RETENTION = f"""
WITH {STAR_CTE},
a AS (SELECT DISTINCT customer_id, date_trunc('month', date_id) AS month FROM fact_sales),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
x AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS months_since,
             count(*) AS active
      FROM a JOIN c USING (customer_id) GROUP BY ALL)
SELECT CAST(x.cohort AS DATE) AS cohort, x.months_since, s.cohort_size, x.active,
       x.active / s.cohort_size AS rate
FROM x JOIN s USING (cohort)
"""

CO_PURCHASED_PAIRS = f"""
WITH {STAR_CTE},
b AS (SELECT DISTINCT customer_id, product_id FROM fact_sales),
k AS (SELECT * FROM b WHERE customer_id IN (SELECT customer_id FROM b GROUP BY customer_id HAVING count(*) <= 200))
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
FROM k x JOIN k y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 20
"""

ORPHAN_FACTS = f"""
WITH {STAR_CTE}
SELECT f.sale_id, f.customer_id, f.product_id,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both'
            WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing,
       f.amount
FROM fact_sales f
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
"""

STAGING_CONSTRAINT_AUDIT = """
SELECT 'customers_clean' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count_if(customer_id IS NULL) AS violations FROM customers_clean
UNION ALL SELECT 'products_clean', 'product_id', 'not_null', count_if(product_id IS NULL) FROM products_clean
UNION ALL SELECT 'sales_clean', 'sale_id', 'not_null', count_if(sale_id IS NULL) FROM sales_clean
UNION ALL SELECT 'sales_clean', 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM sales_clean
UNION ALL SELECT 'sales_clean', 'product_id', 'not_null', count_if(product_id IS NULL) FROM sales_clean
UNION ALL SELECT 'sales_clean', 'sale_ts', 'not_null', count_if(sale_ts IS NULL) FROM sales_clean
UNION ALL SELECT 'customers_clean', 'customer_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM customers_clean WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'products_clean', 'product_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM products_clean WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL SELECT 'sales_clean', 'sale_id', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM sales_clean WHERE sale_id IS NOT NULL GROUP BY sale_id)
UNION ALL SELECT 'customers_clean', 'customer_id', 'max_length', count_if(length(customer_id) > 50) FROM customers_clean
UNION ALL SELECT 'customers_clean', 'email', 'max_length', count_if(length(email) > 200) FROM customers_clean
UNION ALL SELECT 'customers_clean', 'phone', 'max_length', count_if(length(phone) > 50) FROM customers_clean
UNION ALL SELECT 'customers_clean', 'city', 'max_length', count_if(length(city) > 100) FROM customers_clean
UNION ALL SELECT 'products_clean', 'product_id', 'max_length', count_if(length(product_id) > 50) FROM products_clean
UNION ALL SELECT 'products_clean', 'name', 'max_length', count_if(length(name) > 200) FROM products_clean
UNION ALL SELECT 'products_clean', 'category', 'max_length', count_if(length(category) > 100) FROM products_clean
UNION ALL SELECT 'products_clean', 'currency', 'max_length', count_if(length(currency) > 10) FROM products_clean
UNION ALL SELECT 'sales_clean', 'sale_id', 'max_length', count_if(length(sale_id) > 50) FROM sales_clean
UNION ALL SELECT 'sales_clean', 'customer_id', 'max_length', count_if(length(customer_id) > 50) FROM sales_clean
UNION ALL SELECT 'sales_clean', 'product_id', 'max_length', count_if(length(product_id) > 50) FROM sales_clean
"""

QUARANTINED_SALES = f"""
WITH {STAR_CTE}
SELECT sale_id, r.customer_id, r.product_id, r.sale_ts, r.quantity, r.amount, r.extracted_at,
       CASE WHEN r.customer_id IS NULL THEN 'missing_customer'
            WHEN r.product_id IS NULL THEN 'missing_product' ELSE 'missing_sale_ts' END AS reason
FROM (SELECT sale_id, arg_max({{'customer_id': customer_id, 'product_id': product_id, 'sale_ts': sale_ts,
                                'quantity': quantity, 'amount': amount, 'extracted_at': extracted_at}}, extracted_at) AS r
      FROM sales_clean WHERE sale_id IS NOT NULL GROUP BY sale_id)
WHERE r.customer_id IS NULL OR r.product_id IS NULL OR r.sale_ts IS NULL
"""

CUSTOMER_HISTORY = """
WITH v AS (
  SELECT customer_id, extracted_at,
         max({'full_name': trim(coalesce(first_name, '') || ' ' || coalesce(last_name, '')), 'email': email, 'phone': phone, 'city': city}) AS now
  FROM customers_clean WHERE customer_id IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(now) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS before FROM v),
k AS (SELECT * FROM c WHERE before IS NULL OR now IS DISTINCT FROM before)
SELECT customer_id, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to,
       now.full_name, now.email, now.phone, now.city
FROM k
"""

REVENUE_RESTATEMENTS = """
WITH months AS (SELECT DISTINCT date_trunc('month', sale_ts) AS month FROM sales_clean WHERE sale_ts IS NOT NULL),
latest AS (
  SELECT sale_id, arg_max({'c': customer_id, 'p': product_id, 't': sale_ts, 'a': amount}, extracted_at) AS r
  FROM sales_clean WHERE sale_id IS NOT NULL GROUP BY sale_id),
known_then AS (
  SELECT m.month, s.sale_id, arg_max({'c': s.customer_id, 'p': s.product_id, 't': s.sale_ts, 'a': s.amount}, s.extracted_at) AS r
  FROM months m JOIN sales_clean s ON s.extracted_at < m.month + INTERVAL 1 MONTH + INTERVAL 7 DAY
  WHERE s.sale_id IS NOT NULL GROUP BY ALL),
reported AS (
  SELECT month, sale_id, coalesce(r.a, 0) AS amount FROM known_then
  WHERE r.c IS NOT NULL AND r.p IS NOT NULL AND date_trunc('month', r.t) = month),
current AS (
  SELECT date_trunc('month', r.t) AS month, sale_id, coalesce(r.a, 0) AS amount FROM latest
  WHERE r.c IS NOT NULL AND r.p IS NOT NULL AND r.t IS NOT NULL)
SELECT CAST(month AS DATE) AS month, CAST(coalesce(sum(r.amount), 0) AS DECIMAL(22,2)) AS reported_revenue,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(22,2)) AS latest_revenue,
       count_if(r.sale_id IS NULL) AS added_sales, count_if(c.sale_id IS NULL) AS removed_sales,
       count_if(r.amount <> c.amount) AS changed_sales
FROM reported r FULL JOIN current c USING (month, sale_id) GROUP BY month
"""

REVENUE_CHANGE_DRIVERS = f"""
WITH {STAR_CTE},
y AS (SELECT product_id, year(date_id) AS year, sum(amount) AS rev, sum(quantity) AS qty FROM fact_sales GROUP BY ALL),
pairs AS (
  SELECT coalesce(n.product_id, b.product_id) AS product_id, coalesce(n.year, b.year + 1) AS year,
         n.rev, b.rev AS old_rev, CAST(n.qty AS DOUBLE) AS qty, CAST(b.qty AS DOUBLE) AS old_qty
  FROM y n FULL JOIN y b ON b.product_id = n.product_id AND b.year = n.year - 1),
effects AS (
  SELECT p.*, d.category, CAST(rev - old_rev AS DOUBLE) AS change,
         CASE WHEN old_qty = 0 THEN CAST(rev - old_rev AS DOUBLE) ELSE (qty - old_qty) * CAST(old_rev AS DOUBLE) / old_qty END AS volume
  FROM pairs p LEFT JOIN dim_product d ON d.product_id = p.product_id
  WHERE p.year > (SELECT min(year) FROM y) AND p.year <= (SELECT max(year) FROM y))
SELECT year, category, CAST(coalesce(sum(old_rev), 0) AS DECIMAL(22,2)) AS previous_revenue,
       CAST(coalesce(sum(rev) FILTER (WHERE old_rev IS NULL), 0) AS DECIMAL(22,2)) AS new_products,
       CAST(coalesce(sum(old_rev) FILTER (WHERE rev IS NULL), 0) AS DECIMAL(22,2)) AS lost_products,
       coalesce(sum(volume), 0) AS volume_effect, coalesce(sum(change - volume), 0) AS price_effect,
       CAST(coalesce(sum(rev), 0) AS DECIMAL(22,2)) AS revenue
FROM effects GROUP BY year, category
"""


def _star_values(where: str) -> str:
    """Business keys and values of all star rows built from the extracts that pass ``where``."""
    staged = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {where})" for t in ("customers_clean", "products_clean", "sales_clean"))
    tables = {
        "dim_customer": ("customer_id", "full_name", "email", "phone", "city"),
        "dim_product": ("product_id", "name", "category", "price", "currency", "active"),
        "dim_date": ("date_id", "day", "month", "year", "quarter", "month_name"),
        "fact_sales": ("sale_id", "customer_id", "product_id", "date_id", "quantity", "amount"),
    }
    rows = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS business_key, {list(columns)} AS names,"
        f" [{', '.join(f'CAST({c} AS VARCHAR)' for c in columns)}] AS vals FROM {t}"
        for t, (key, *columns) in tables.items()
    )
    return f"(WITH {staged}, {STAR_CTE} {rows})"


WAREHOUSE_CHANGES = f"""
WITH compared AS (
  SELECT table_name, business_key, b.vals AS old, a.vals AS new,
         list_filter(a.names, lambda n, i: a.vals[i] IS DISTINCT FROM b.vals[i]) AS differing
  FROM {_star_values("extracted_at < TIMESTAMP '2024-01-01'")} b
  FULL JOIN {_star_values("true")} a USING (table_name, business_key))
SELECT table_name, business_key, CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed' ELSE 'updated' END AS change,
       CASE WHEN old IS NOT NULL AND new IS NOT NULL THEN differing END AS changed_columns
FROM compared WHERE old IS NULL OR new IS NULL OR len(differing) > 0
"""
