"""Physical plan properties that matter at scale."""

import re

import pytest

from compare import data_dir
from kirana import jobs
from kirana.plans import etl
from kirana.session import scratch_dir
from kirana.sources.store import TableStore


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def plans_of(spark, job) -> list[str]:
    """The physical plans of everything that ``job`` runs."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()

    def runs():
        bus.waitUntilEmpty()
        found = store.executionsList()
        return {found.apply(i).executionId(): found.apply(i) for i in range(found.size())}

    before = runs()
    job()
    return [run.physicalPlanDescription() for k, run in runs().items() if k not in before]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize("name", [
    "clean_customers", "clean_sales", "sales_rejects", "purchase_history", "category_revenue",
    "column_profile", "customer_identity_clusters", "co_purchased_pairs", "append_reviews",
])
def test_no_python_in_hot_path(spark, folder, name):
    plan = executed(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("name", ["top_products_per_category", "sample_sales_audit"])
def test_top_k_is_limited_before_the_shuffle(spark, folder, name):
    plan = executed(getattr(jobs, name)(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_first_row_per_key_aggregates_partially(spark, folder):
    # The job writes its tables, so the aggregation is in the plans of the writes.
    plans = plans_of(spark, lambda: jobs.clean_sales(spark, folder))
    assert any("partial_min_by" in plan and "transaction_id" in plan for plan in plans)


def test_year_filter_reaches_scan(spark, folder):
    plan = executed(jobs.monthly_trend(spark, folder))
    assert "(order_date" in plan and ">= 2024-01-01" in plan and "< 2025-01-01" in plan


def test_feed_scan_prunes_columns(spark, folder):
    plan = executed(jobs.file_quality_profile(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("[", 1)[1].split("]", 1)[0]
    assert "status" not in columns and "transaction_id" not in columns and "transaction_date" in columns


def test_first_load_numbers_orders_and_items_without_joining_them(spark, folder):
    store = TableStore(spark, scratch_dir(spark, "load-plans"))
    plans = plans_of(spark, lambda: etl.run_etl(spark, jobs.feeds(spark, folder), store))
    keys = [line for plan in plans for line in plan.splitlines() if "keys [" in line and ("Left" in line or "Right" in line)]
    assert any("customer_id" in line for line in keys)
    assert not any("transaction_id" in line for line in keys)


@pytest.mark.parametrize("name", ["warehouse_from_feeds", "load_multi_line_orders"])
def test_cleaned_sales_are_kept_between_the_tables_made_from_them(spark, folder, name):
    jobs.etl_store(spark, folder)
    plans = plans_of(spark, lambda: getattr(jobs, name)(spark, folder))
    assert any(re.search(r"InMemoryTableScan\nOutput \[\d+\]: \[[^\]]*subtotal#", plan) for plan in plans)
