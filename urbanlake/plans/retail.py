"""Retail orders: loads, validation and the sales dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlake.operators import orders as O
from urbanlake.operators import retail_reports as RR
from urbanlake.session import scratch_path
from urbanlake.sources.lake import materialize
from urbanlake.sources.sinks import export_csv
from urbanlake.sources.tables import read_table

# Reporting date of the dashboard and the filter and paging settings it shows.
DASHBOARD_AS_OF = "2026-03-29 00:00:00"
SEARCH = {"search": "an", "branch": "Riverside", "date_from": "2026-03-05",
          "date_to": "2026-03-12"}
ORDERS_PAGE = 3
ORDERS_PER_PAGE = 50


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "transactions"),
            read_table(spark, data_dir, "product_catalog"),
            read_table(spark, data_dir, "shop_customers"))


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table built from the full-load files (not written)."""
    return O.load_orders(*_inputs(spark, data_dir))


def orders_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced orders from the full-load files, first valid line per id, written as a table.

    Rejected lines are set aside with their reason next to the table.
    """
    tx, products, customers = _inputs(spark, data_dir)
    root = scratch_path(spark, "retail")
    rejected = O.rejected_lines(tx, products).where(F.col("status") != "accepted")
    materialize(rejected, f"{root}/rejected_lines")
    return materialize(O.load_orders(tx, products, customers), f"{root}/orders")


_T = "' ' || chr(9)"
_INT = r"[ \t]*[+-]?[0-9]+[ \t]*"


def _int(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_INT}') "
            f"THEN TRY_CAST(trim({col}, {_T}) AS BIGINT) END")


def _parsed_sql(prefix_filter: str) -> str:
    return f"""
  SELECT t.*, {_int('transaction_id')} AS tx_id, {_int('customer_id')} AS cid,
         {_int('product_id')} AS pid, {_int('quantity')} AS qty,
         try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS ts
  FROM transactions t WHERE {prefix_filter}"""


def _orders_sql(prefix_filter: str, extra: str = "TRUE", keep: str = "ASC",
                order: str = "source_file, line_no") -> str:
    return f"""
WITH p AS ({_parsed_sql(prefix_filter)}),
v AS (
  SELECT p.*, c.name AS product_name, c.price FROM p JOIN product_catalog c ON c.id = p.pid
  WHERE tx_id IS NOT NULL AND cid IS NOT NULL AND qty IS NOT NULL AND ts IS NOT NULL
    AND {extra}),
w AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY {order.replace(',', f' {keep},')} {keep})
        AS rn FROM v)
SELECT tx_id AS transaction_id, pid AS product_id, qty AS quantity, product_name,
       CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(28, 10)) * qty * 47.5, 2)
            AS DECIMAL(18, 2)) AS amount,
       CASE WHEN cu.id IS NULL THEN 'Unknown'
            ELSE coalesce(cu.first_name, '') || ' ' || coalesce(cu.last_name, '') END
         AS customer_full_name,
       transaction_date, branch, CAST(strftime(ts, '%Y%m%d') AS INTEGER) AS transaction_date_key
FROM w LEFT JOIN shop_customers cu ON cu.id = w.cid WHERE rn = 1
"""


ORDERS_FULL_LOAD_SQL = _orders_sql("starts_with(source_file, 'transactions_')")


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spending per customer id, so that namesakes stay apart."""
    tx, products, customers = _inputs(spark, data_dir)
    orders = materialize(O.load_orders(tx, products, customers, with_customer_id=True), f"{scratch_path(spark, 'retail')}/customer_orders")
    return O.customer_history(orders, customers)


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH o AS ({ORDERS_FULL_LOAD_SQL.replace("SELECT tx_id AS", "SELECT cid AS customer_id, tx_id AS")}),
per_id AS (
  SELECT customer_id, count(*) AS orders, sum(amount) AS total_spent,
         min(CAST(transaction_date AS TIMESTAMP)) AS first_order, max(CAST(transaction_date AS TIMESTAMP)) AS last_order
  FROM o GROUP BY 1)
SELECT coalesce(c.id, p.customer_id) AS customer_id,
       CASE WHEN c.id IS NULL THEN 'Unknown' ELSE coalesce(first_name, '') || ' ' || coalesce(last_name, '') END AS customer_full_name,
       coalesce(orders, 0) AS orders, CAST(coalesce(total_spent, 0) AS DECIMAL(38, 2)) AS total_spent, first_order, last_order
FROM shop_customers c FULL JOIN per_id p ON p.customer_id = c.id
"""


def orders_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load plus ids above its largest id from the full and new files."""
    tx, products, customers = _inputs(spark, data_dir)
    root = scratch_path(spark, "retail")
    current = materialize(O.load_orders(tx, products, customers), f"{root}/orders_v1")
    return materialize(O.load_orders_delta(current, tx, products, customers),
                       f"{root}/orders_v2")


ORDERS_DELTA_LOAD_SQL = f"""
WITH base AS ({ORDERS_FULL_LOAD_SQL}),
m AS (SELECT coalesce(max(transaction_id), 0) AS m FROM base),
added AS ({_orders_sql(
    "(starts_with(source_file, 'transactions_') OR starts_with(source_file, 'new_transactions_'))",
    "tx_id > (SELECT coalesce(max(transaction_id), 0) FROM base)")})
SELECT * FROM base UNION ALL SELECT * FROM added
"""


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load merged with the newest transaction file."""
    tx, products, customers = _inputs(spark, data_dir)
    root = scratch_path(spark, "retail")
    current = materialize(O.load_orders(tx, products, customers), f"{root}/orders_v1")
    return materialize(O.upsert_orders(current, tx, products, customers), f"{root}/orders_v2")


_NEWEST = ("source_file = (SELECT source_file FROM transactions "
           "ORDER BY file_modified DESC, source_file DESC LIMIT 1)")

ORDERS_UPSERT_SQL = f"""
WITH base AS ({ORDERS_FULL_LOAD_SQL}),
changes AS ({_orders_sql(_NEWEST, keep="DESC", order="line_no")})
SELECT * FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM changes)
UNION ALL SELECT * FROM changes
"""


def transaction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full-load line labelled accepted, duplicate, unknown_product or bad_field."""
    tx = read_table(spark, data_dir, "transactions")
    products = read_table(spark, data_dir, "product_catalog")
    return O.rejected_lines(tx, products).orderBy("source_file", "line_no")


TRANSACTION_VALIDATION_SQL = f"""
WITH p AS ({_parsed_sql("starts_with(source_file, 'transactions_')")}),
k AS (
  SELECT p.*, c.id IS NOT NULL AS known,
         (tx_id IS NULL OR cid IS NULL OR pid IS NULL OR qty IS NULL OR ts IS NULL) AS bad
  FROM p LEFT JOIN product_catalog c ON c.id = p.pid),
f AS (
  SELECT tx_id, min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 12, '0')) AS first_pos
  FROM k WHERE NOT bad AND known GROUP BY tx_id)
SELECT k.source_file, k.line_no, k.tx_id AS transaction_id,
       CASE WHEN bad THEN 'bad_field' WHEN NOT known THEN 'unknown_product'
            WHEN source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 12, '0') = f.first_pos
            THEN 'accepted' ELSE 'duplicate' END AS status
FROM k LEFT JOIN f USING (tx_id)
ORDER BY source_file, line_no
"""


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeat of a raw transaction id after its first line, with both positions."""
    return O.duplicate_ids(read_table(spark, data_dir, "transactions"))


DUPLICATE_TRANSACTION_REPORT_SQL = """
WITH r AS (
  SELECT transaction_id, source_file, line_no,
         first_value(source_file) OVER w AS first_file, first_value(line_no) OVER w AS first_line_no,
         row_number() OVER w AS rn
  FROM transactions WHERE transaction_id IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_id ORDER BY source_file, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT transaction_id, source_file, line_no, first_file, first_line_no FROM r WHERE rn > 1
"""


# ---- dashboard -------------------------------------------------------------

def orders_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue, distinct customers and products, orders of the last week."""
    return RR.orders_overview(full_load(spark, data_dir), DASHBOARD_AS_OF)


_ORDERS_CTE = f"o AS ({ORDERS_FULL_LOAD_SQL})"
_TS = "strptime(transaction_date, '%Y-%m-%d %H:%M:%S')"

ORDERS_OVERVIEW_SQL = f"""
WITH {_ORDERS_CTE}
SELECT count(*) AS total_orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38, 2)) AS total_revenue,
       count(DISTINCT customer_full_name) AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       CAST(count_if({_TS} >= TIMESTAMP '2026-03-22 00:00:00') AS BIGINT) AS recent_orders
FROM o
"""


def sales_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales and order counts of the last 30 days, oldest first."""
    return RR.sales_over_time(full_load(spark, data_dir), DASHBOARD_AS_OF)


SALES_OVER_TIME_SQL = f"""
WITH {_ORDERS_CTE}
SELECT CAST({_TS} AS DATE) AS sale_date, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales,
       count(*) AS order_count
FROM o WHERE {_TS} >= TIMESTAMP '2026-02-27 00:00:00'
GROUP BY 1 ORDER BY 1
"""


def sales_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and orders per branch with each branch's share of all sales."""
    return RR.sales_by_branch(full_load(spark, data_dir))


SALES_BY_BRANCH_SQL = f"""
WITH {_ORDERS_CTE},
g AS (SELECT branch, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales, count(*) AS order_count
      FROM o GROUP BY branch),
t AS (SELECT sum(amount) AS total FROM o)
SELECT branch, total_sales, order_count,
       CASE WHEN t.total = 0 THEN 0.0
            ELSE CAST(round(CAST(total_sales AS DECIMAL(38, 2)) * 100 / t.total, 1) AS DOUBLE) END
         AS share_pct
FROM g, t ORDER BY total_sales DESC, branch ASC NULLS LAST
"""


def sales_quick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day average order value and daily sales, product groups and branches."""
    return RR.sales_quick_stats(full_load(spark, data_dir), DASHBOARD_AS_OF)


SALES_QUICK_STATS_SQL = f"""
WITH {_ORDERS_CTE},
w AS (SELECT sum(amount) AS s, count(*) AS n, count(DISTINCT CAST({_TS} AS DATE)) AS d
      FROM o WHERE {_TS} >= TIMESTAMP '2026-02-27 00:00:00'),
a AS (SELECT count(DISTINCT (product_id, product_name)) AS g, count(DISTINCT branch) AS b FROM o)
SELECT CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n ELSE 0.0 END AS avg_order_value,
       CASE WHEN d > 0 THEN CAST(s AS DOUBLE) / d ELSE 0.0 END AS avg_daily_sales,
       CAST(least(g, 1000) AS BIGINT) AS product_groups, CAST(b AS BIGINT) AS branches
FROM w, a
"""


def branch_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct branches for the filter menu."""
    return RR.branch_choices(full_load(spark, data_dir))


BRANCH_CHOICES_SQL = f"""
WITH {_ORDERS_CTE}
SELECT DISTINCT branch FROM o WHERE branch IS NOT NULL ORDER BY branch
"""


def top_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch with the highest sales, or N/A with zero."""
    return RR.top_branch(full_load(spark, data_dir))


TOP_BRANCH_SQL = f"""
WITH {_ORDERS_CTE},
g AS (SELECT branch, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales, 1 AS k FROM o
      GROUP BY branch
      UNION ALL SELECT 'N/A', CAST(0 AS DECIMAL(38, 2)), 2)
SELECT branch, total_sales FROM g ORDER BY k, total_sales DESC, branch ASC NULLS LAST LIMIT 1
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products by sales value."""
    return RR.top_products(full_load(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
WITH {_ORDERS_CTE},
g AS (SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity,
             CAST(sum(amount) AS DECIMAL(38, 2)) AS total_sales, count(*) AS order_count
      FROM o GROUP BY product_id, product_name)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id, product_name) AS INTEGER)
         AS rank, *
FROM g ORDER BY rank LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers (by full name) with the most orders."""
    return RR.top_customers(full_load(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
WITH {_ORDERS_CTE},
g AS (SELECT customer_full_name, count(*) AS transaction_count,
             CAST(sum(amount) AS DECIMAL(38, 2)) AS total_spent
      FROM o GROUP BY customer_full_name)
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, customer_full_name) AS INTEGER)
         AS rank, *
FROM g ORDER BY rank LIMIT 10
"""


def orders_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders matching the dashboard's text, branch and date filters."""
    return RR.filter_orders(full_load(spark, data_dir), **SEARCH)


ORDERS_SEARCH_SQL = f"""
WITH {_ORDERS_CTE}
SELECT * FROM o
WHERE (lower(customer_full_name) LIKE '%an%' OR lower(product_name) LIKE '%an%')
  AND branch = 'Riverside'
  AND CAST({_TS} AS DATE) BETWEEN DATE '2026-03-05' AND DATE '2026-03-12'
"""


def orders_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 3 of the orders list, newest first, with totals; the list is also exported."""
    orders = full_load(spark, data_dir)
    order = [F.col("transaction_date").desc(), F.col("transaction_id").asc()]
    export_csv(orders.orderBy(*order), f"{scratch_path(spark, 'exports')}/orders_csv")
    page = RR.paginate(orders, order, ORDERS_PAGE, ORDERS_PER_PAGE)
    return page.select("position", *orders.columns, "total", "total_pages")


ORDERS_PAGE_SQL = f"""
WITH {_ORDERS_CTE},
n AS (SELECT row_number() OVER (ORDER BY transaction_date DESC, transaction_id) AS position, *
      FROM o)
SELECT CAST(position AS BIGINT) AS position, transaction_id, product_id, quantity, product_name,
       amount, customer_full_name, transaction_date, branch, transaction_date_key,
       (SELECT count(*) FROM o) AS total,
       CAST(ceil((SELECT count(*) FROM o) / 50.0) AS BIGINT) AS total_pages
FROM n WHERE position BETWEEN 101 AND 150 ORDER BY position
"""
