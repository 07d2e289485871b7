"""Retail loads, dashboard and people queries against their SQL statements."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import people as PE
from urbanlake.plans import retail as RT

CASES = [
    (RT.orders_full_load, RT.ORDERS_FULL_LOAD_SQL, False),
    (RT.orders_delta_load, RT.ORDERS_DELTA_LOAD_SQL, False),
    (RT.orders_upsert, RT.ORDERS_UPSERT_SQL, False),
    (RT.transaction_validation, RT.TRANSACTION_VALIDATION_SQL, True),
    (RT.duplicate_transaction_report, RT.DUPLICATE_TRANSACTION_REPORT_SQL, False),
    (RT.customer_order_history, RT.CUSTOMER_ORDER_HISTORY_SQL, False),
    (RT.orders_overview, RT.ORDERS_OVERVIEW_SQL, False),
    (RT.sales_over_time, RT.SALES_OVER_TIME_SQL, True),
    (RT.sales_by_branch, RT.SALES_BY_BRANCH_SQL, True),
    (RT.sales_quick_stats, RT.SALES_QUICK_STATS_SQL, False),
    (RT.branch_choices, RT.BRANCH_CHOICES_SQL, True),
    (RT.top_branch, RT.TOP_BRANCH_SQL, True),
    (RT.top_products, RT.TOP_PRODUCTS_SQL, True),
    (RT.top_customers, RT.TOP_CUSTOMERS_SQL, True),
    (RT.orders_search, RT.ORDERS_SEARCH_SQL, False),
    (RT.orders_page, RT.ORDERS_PAGE_SQL, True),
    (PE.people_salary_bands, PE.PEOPLE_SALARY_BANDS_SQL, False),
    (PE.people_stats, PE.PEOPLE_STATS_SQL, False),
    (PE.salary_distribution, PE.SALARY_DISTRIBUTION_SQL, True),
    (PE.top_cities, PE.TOP_CITIES_SQL, True),
    (PE.city_choices, PE.CITY_CHOICES_SQL, True),
    (PE.people_search, PE.PEOPLE_SEARCH_SQL, False),
    (PE.people_page, PE.PEOPLE_PAGE_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_statuses_add_up_and_match_orders(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    labels = RT.transaction_validation(spark, data_dir).cache()
    tx = spark.read.parquet(f"{data_dir}/transactions.parquet")
    full = tx.where(tx.source_file.startswith("transactions_")).count()
    counts = {r["status"]: r["count"] for r in labels.groupBy("status").count().collect()}
    assert sum(counts.values()) == full
    assert set(counts) <= {"accepted", "duplicate", "unknown_product", "bad_field"}
    accepted = labels.where("status = 'accepted'").select("transaction_id")
    orders = RT.full_load(spark, data_dir).select("transaction_id")
    assert accepted.count() == orders.count() == accepted.distinct().count()
    assert accepted.exceptAll(orders).count() == 0
