"""Each job against the DuckDB statement that states its result."""

import pytest

from compare import data_dir, diff, duck, duck_rows, spark_rows
from kirana import jobs
from kirana.plans import catalog_sql, cleaning_sql, etl_sql, profiling_sql, warehouse_sql

CASES = {
    "clean_customers": cleaning_sql.CLEAN_CUSTOMERS,
    "clean_products": cleaning_sql.CLEAN_PRODUCTS,
    "customer_latest_attributes": cleaning_sql.CUSTOMER_LATEST_ATTRIBUTES,
    "clean_sales": cleaning_sql.CLEAN_SALES,
    "sales_rejects": cleaning_sql.SALES_REJECTS,
    "split_orders": cleaning_sql.SPLIT_ORDERS,
    "recovered_sales": cleaning_sql.RECOVERED_SALES,
    "load_multi_line_orders": cleaning_sql.MULTI_LINE_ORDERS,
    "price_realization": cleaning_sql.PRICE_REALIZATION,
    "stock_cover": cleaning_sql.STOCK_COVER,
    "warehouse_changes": warehouse_sql.WAREHOUSE_CHANGES,
    "customer_history": warehouse_sql.CUSTOMER_HISTORY,
    "revenue_restatements": warehouse_sql.REVENUE_RESTATEMENTS,
    "run_etl": etl_sql.RUN_ETL,
    "etl_rerun_idempotent": etl_sql.ETL_RERUN_IDEMPOTENT,
    "load_orders_items": etl_sql.LOAD_ORDERS_ITEMS,
    "load_customers": etl_sql.LOAD_CUSTOMERS,
    "load_products": etl_sql.LOAD_PRODUCTS,
    "purchase_history": etl_sql.PURCHASE_HISTORY,
    "category_sales": etl_sql.CATEGORY_SALES,
    "monthly_trend": etl_sql.MONTHLY_TREND,
    "city_revenue": etl_sql.CITY_REVENUE,
    "status_mix_monthly": etl_sql.STATUS_MIX_MONTHLY,
    "constraint_audit": etl_sql.CONSTRAINT_AUDIT,
    "warehouse_refresh": warehouse_sql.WAREHOUSE_REFRESH,
    "staging_constraint_audit": warehouse_sql.STAGING_CONSTRAINT_AUDIT,
    "orphan_facts": warehouse_sql.ORPHAN_FACTS,
    "quarantined_sales": warehouse_sql.QUARANTINED_SALES,
    "sales_kpis": warehouse_sql.SALES_KPIS,
    "top_customers": warehouse_sql.TOP_CUSTOMERS,
    "category_revenue": warehouse_sql.CATEGORY_REVENUE,
    "revenue_change_drivers": warehouse_sql.REVENUE_CHANGE_DRIVERS,
    "ytd_revenue": warehouse_sql.YTD_REVENUE,
    "price_band_revenue": warehouse_sql.PRICE_BAND_REVENUE,
    "daily_revenue": warehouse_sql.DAILY_REVENUE,
    "rolling_revenue_7d": warehouse_sql.ROLLING_REVENUE_7D,
    "quarterly_category_revenue": warehouse_sql.QUARTERLY_CATEGORY_REVENUE,
    "top_products_per_category": warehouse_sql.TOP_PRODUCTS_PER_CATEGORY,
    "rfm_measures": warehouse_sql.RFM_MEASURES,
    "cohort_retention": warehouse_sql.COHORT_RETENTION,
    "co_purchased_pairs": warehouse_sql.CO_PURCHASED_PAIRS,
    "find_products": catalog_sql.FIND_PRODUCTS,
    "unnest_reviews": catalog_sql.UNNEST_REVIEWS,
    "top_rated_products": catalog_sql.TOP_RATED_PRODUCTS,
    "category_prices": catalog_sql.CATEGORY_PRICES,
    "rating_histogram": catalog_sql.RATING_HISTOGRAM,
    "spec_key_usage": catalog_sql.SPEC_KEY_USAGE,
    "review_monthly_stats": catalog_sql.REVIEW_MONTHLY_STATS,
    "standard_phones": profiling_sql.STANDARD_PHONES,
    "standard_dates": profiling_sql.STANDARD_DATES,
    "canonical_categories": profiling_sql.CANONICAL_CATEGORIES,
    "parse_amounts": profiling_sql.PARSE_AMOUNTS,
    "category_median_prices": profiling_sql.CATEGORY_MEDIAN_PRICES,
    "exact_duplicates": profiling_sql.EXACT_DUPLICATES,
    "shared_email_customers": profiling_sql.SHARED_EMAIL_CUSTOMERS,
    "column_profile": profiling_sql.COLUMN_PROFILE,
    "file_quality_profile": profiling_sql.FILE_QUALITY_PROFILE,
    "late_sales_report": profiling_sql.LATE_SALES_REPORT,
    "product_price_changes": profiling_sql.PRODUCT_PRICE_CHANGES,
}

# Jobs over the sales fact: on the odd tables some sales have several latest
# versions that tie on extracted_at with different content, where any one may
# be chosen, so they are compared on the regular tables only.
TIE_SENSITIVE = {
    "warehouse_refresh", "sales_kpis", "category_revenue", "ytd_revenue", "price_band_revenue", "daily_revenue",
    "rolling_revenue_7d", "quarterly_category_revenue", "top_products_per_category", "rfm_measures",
    "cohort_retention", "co_purchased_pairs", "top_customers", "orphan_facts", "quarantined_sales", "revenue_restatements",
    "revenue_change_drivers", "warehouse_changes",
}

_CON = {}


def _con(scale):
    if scale not in _CON:
        _CON[scale] = duck(data_dir(scale))
    return _CON[scale]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, name):
    folder = data_dir("sf0.001")
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(_con("sf0.001"), CASES[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(set(CASES) - TIE_SENSITIVE))
def test_odd_rows(spark, name):
    folder = data_dir("odd")
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(_con("odd"), CASES[name])
    assert got == want, diff(got, want)
