"""DuckDB SQL stating the results of the catalog jobs."""

FIND_PRODUCTS = """
SELECT name, price, stock FROM catalog_docs WHERE category = 'Electronics' AND price < 50000
"""

UNNEST_REVIEWS = """
SELECT product_id, name, r.user, r.rating, r.comment, r.date
FROM (SELECT product_id, name, unnest(reviews) AS r FROM catalog_docs)
"""

TOP_RATED_PRODUCTS = """
SELECT product_id, min(name) AS name, avg(r.rating) AS avgRating
FROM (SELECT product_id, name, unnest(reviews) AS r FROM catalog_docs)
GROUP BY product_id HAVING avg(r.rating) >= 4.0
"""

CATEGORY_PRICES = """
SELECT category, avg(price) AS avg_price, count(*) AS product_count FROM catalog_docs GROUP BY category
"""

RATING_HISTOGRAM = """
SELECT category, r.rating, count(*) AS reviews
FROM (SELECT category, unnest(reviews) AS r FROM catalog_docs) GROUP BY ALL
"""

SPEC_KEY_USAGE = """
SELECT category, e.key AS spec_key, count(*) AS documents, count(DISTINCT e.value) AS distinct_values
FROM (SELECT category, unnest(map_entries(specs)) AS e FROM catalog_docs) GROUP BY ALL
"""

REVIEW_MONTHLY_STATS = """
WITH r AS (
  SELECT product_id, x.rating,
         coalesce(try_strptime(x.date, '%Y-%m-%dT%H:%M:%SZ'), try_strptime(x.date, '%Y-%m-%d')) AS ts
  FROM (SELECT product_id, unnest(reviews) AS x FROM catalog_docs))
SELECT product_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS reviews, avg(rating) AS avg_rating
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""
