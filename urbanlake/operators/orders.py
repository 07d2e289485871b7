"""Retail orders: validation, pricing and the full, delta, upsert and reprice loads.

Transaction lines arrive as text with the file and line they came from.  A
line is valid when its ids and quantity are base-10 integers, its date is a
real ``yyyy-MM-dd HH:mm:ss`` and its product is in the catalogue.  Per
transaction id one valid line wins: the first in file order for loads, the
last for upserts.  The winner is picked with ``min_by``/``max_by`` in a
grouped aggregation, which combines partially inside every task, so an id
repeated any number of times never gathers in one place.

Loads return new snapshots of the orders table; nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlake.functions.money import DEFAULT_USD_TO_EGP, convert_amount, parse_datetime, parse_integer
from urbanlake.functions.time import date_key
from urbanlake.operators.dedupe import dedupe_by_key
from urbanlake.operators.lookups import bounded_broadcast
from urbanlake.schemas import ORDER_COLUMNS

FULL_LOAD_FILES = ("transactions_",)
DELTA_FILES = ("transactions_", "new_transactions_")

_FILE_ORDER = ["source_file", "line_no"]


def files_starting_with(tx: DataFrame, prefixes: tuple[str, ...]) -> DataFrame:
    cond = None
    for p in prefixes:
        part = F.col("source_file").startswith(p)
        cond = part if cond is None else cond | part
    return tx.where(cond)


def parse_transactions(tx: DataFrame) -> DataFrame:
    """Add typed fields (NULL when a field does not parse) and ``bad_field``."""
    parsed = tx.withColumns({
        "_tx_id": parse_integer("transaction_id"),
        "_customer_id": parse_integer("customer_id"),
        "_product_id": parse_integer("product_id"),
        "_quantity": parse_integer("quantity"),
        "_ts": parse_datetime("transaction_date"),
    })
    ok = (F.col("_tx_id").isNotNull() & F.col("_customer_id").isNotNull()
          & F.col("_product_id").isNotNull() & F.col("_quantity").isNotNull()
          & F.col("_ts").isNotNull())
    return parsed.withColumn("bad_field", ~ok)


def _catalog(products: DataFrame) -> DataFrame:
    return bounded_broadcast(products.select(F.col("id").alias("_product_id"),
                                             F.col("name").alias("_product_name"),
                                             F.col("price").alias("_price")))


# Columns a valid line carries into the per-id choice and the pricing.
_LINE_COLUMNS = ["_tx_id", "_customer_id", "_product_id", "_quantity", "_ts", "transaction_date",
                 "branch", "source_file", "line_no", "_product_name", "_price"]


def valid_lines(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Parsed lines whose fields parse and whose product is in the catalogue,
    reduced to the columns that choosing and pricing need."""
    return (parse_transactions(tx).where(~F.col("bad_field"))
            .join(_catalog(products), "_product_id", "inner").select(*_LINE_COLUMNS))


def pick_per_id(lines: DataFrame, keep: str = "first",
                order: list[str] | None = None) -> DataFrame:
    """One line per transaction id: the first (or last) in ``order``."""
    return dedupe_by_key(lines, "_tx_id", order or _FILE_ORDER, keep)


def price_lines(lines: DataFrame, customers: DataFrame, rate: float = DEFAULT_USD_TO_EGP,
                with_customer_id: bool = False) -> DataFrame:
    """Orders columns for chosen lines: product, amount in EGP, customer name, date key,
    and on request the customer's id."""
    names = bounded_broadcast(customers.select(
        F.col("id").alias("_customer_id"),
        F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "),
                 F.coalesce("last_name", F.lit(""))).alias("_full_name")))
    joined = lines.join(names, "_customer_id", "left")
    return joined.select(
        F.col("_tx_id").alias("transaction_id"),
        F.col("_product_id").alias("product_id"),
        F.col("_quantity").alias("quantity"),
        F.col("_product_name").alias("product_name"),
        convert_amount("_price", "_quantity", rate).alias("amount"),
        F.coalesce("_full_name", F.lit("Unknown")).alias("customer_full_name"),
        F.col("transaction_date"),
        F.col("branch"),
        date_key("_ts").alias("transaction_date_key"),
        *[F.col("_customer_id").alias("customer_id")] * with_customer_id,
    )


def load_orders(tx: DataFrame, products: DataFrame, customers: DataFrame,
                rate: float = DEFAULT_USD_TO_EGP,
                files: tuple[str, ...] = FULL_LOAD_FILES, with_customer_id: bool = False) -> DataFrame:
    """Full build of the orders table from the full-load files."""
    lines = valid_lines(files_starting_with(tx, files), products)
    return price_lines(pick_per_id(lines, "first"), customers, rate, with_customer_id)


def rejected_lines(tx: DataFrame, products: DataFrame,
                   files: tuple[str, ...] = FULL_LOAD_FILES) -> DataFrame:
    """Every input line with its status: accepted, duplicate, unknown_product or bad_field.

    Accepted lines are exactly those kept by ``load_orders``.
    """
    parsed = parse_transactions(files_starting_with(tx, files))
    known = products.select(F.col("id").alias("_product_id"), F.lit(True).alias("_known"))
    parsed = parsed.join(bounded_broadcast(known), "_product_id", "left")
    usable = parsed.where(~F.col("bad_field") & F.col("_known").isNotNull())
    firsts = usable.groupBy("_tx_id").agg(F.min(F.struct(*_FILE_ORDER)).alias("_first"))
    labelled = parsed.join(firsts, "_tx_id", "left")
    is_first = ((F.col("_first.source_file") == F.col("source_file"))
                & (F.col("_first.line_no") == F.col("line_no")))
    status = (F.when(F.col("bad_field"), "bad_field")
              .when(F.col("_known").isNull(), "unknown_product")
              .when(is_first, "accepted").otherwise("duplicate"))
    return labelled.select("source_file", "line_no",
                           F.col("_tx_id").alias("transaction_id"), status.alias("status"))


def delta_orders(orders: DataFrame, tx: DataFrame, products: DataFrame, customers: DataFrame,
                 rate: float = DEFAULT_USD_TO_EGP, files: tuple[str, ...] = DELTA_FILES) -> DataFrame:
    """Orders with ids above the largest stored one (0 when there are none)."""
    top = orders.agg(F.max("transaction_id")).collect()[0][0] or 0
    candidates = files_starting_with(tx, files).where(parse_integer("transaction_id") > top)
    lines = valid_lines(candidates, products)
    return price_lines(pick_per_id(lines, "first"), customers, rate).select(*ORDER_COLUMNS)


def load_orders_delta(orders: DataFrame, tx: DataFrame, products: DataFrame,
                      customers: DataFrame, rate: float = DEFAULT_USD_TO_EGP,
                      files: tuple[str, ...] = DELTA_FILES) -> DataFrame:
    """Existing orders plus ids above the current maximum (0 when empty).

    Late lower ids and edits of loaded ids are ignored.
    """
    added = delta_orders(orders, tx, products, customers, rate, files)
    return orders.select(*ORDER_COLUMNS).unionByName(added)


def newest_source_file(tx: DataFrame) -> str | None:
    """The file with the latest modification time, ties to the greater name."""
    row = tx.agg(F.max(F.struct("file_modified", "source_file")).alias("m")).collect()[0]["m"]
    return row["source_file"] if row else None


def changed_orders(tx: DataFrame, products: DataFrame, customers: DataFrame,
                   rate: float = DEFAULT_USD_TO_EGP) -> DataFrame:
    """The orders that one file adds or replaces; the last valid line of an id wins."""
    lines = pick_per_id(valid_lines(tx, products), "last", ["line_no"])
    return price_lines(lines, customers, rate).select(*ORDER_COLUMNS)


def replace_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the changed ones in place of those that have their ids."""
    kept = orders.join(changes.select("transaction_id"), "transaction_id", "left_anti")
    return kept.select(*ORDER_COLUMNS).unionByName(changes.select(*ORDER_COLUMNS))


def upsert_orders(orders: DataFrame, tx: DataFrame, products: DataFrame,
                  customers: DataFrame, rate: float = DEFAULT_USD_TO_EGP) -> DataFrame:
    """Merge the newest file: insert new ids, replace known ones; the last valid line wins."""
    newest = newest_source_file(tx)
    if newest is None:
        return orders
    return replace_orders(orders, changed_orders(tx.where(F.col("source_file") == newest), products, customers, rate))


def merge_files(orders: DataFrame, tx: DataFrame, products: DataFrame, customers: DataFrame,
                rate: float = DEFAULT_USD_TO_EGP) -> DataFrame:
    """Merge any number of files at once, with the result of merging them one by one from
    the oldest to the newest, ties by name: an id gets its last valid line of the newest
    file that has one."""
    aged = tx.withColumn("source_file", F.struct("file_modified", "source_file"))
    return replace_orders(orders, price_lines(pick_per_id(valid_lines(aged, products), "last"), customers, rate))


def customer_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and spending per customer id, for registered customers and for ids that
    only orders have.  ``orders`` carry their ``customer_id``."""
    per_id = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("total_spent"),
        *[f(F.to_timestamp_ntz("transaction_date", F.lit("yyyy-MM-dd HH:mm:ss"))).alias(name)
          for f, name in ((F.min, "first_order"), (F.max, "last_order"))])
    name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    registered = customers.where("id is not null").groupBy(F.col("id").alias("customer_id")).agg(F.min(name).alias("_name"))
    return registered.join(per_id, "customer_id", "full").select(
        "customer_id", F.coalesce("_name", F.lit("Unknown")).alias("customer_full_name"), F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("total_spent", F.lit(0).cast("decimal(38,2)")).alias("total_spent"), "first_order", "last_order")


def reprice_catalog(products: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Catalogue with the new prices applied to the changed ids."""
    change = new_prices.select(F.col("id"), F.col("new_price"))
    return (products.join(bounded_broadcast(change), "id", "left")
            .select("id", "name", F.coalesce(F.col("new_price").cast("double"),
                                             F.col("price")).alias("price")))


def reprice_orders(orders: DataFrame, new_prices: DataFrame,
                   rate: float = DEFAULT_USD_TO_EGP) -> DataFrame:
    """Restate the amount of every order of a repriced product."""
    change = new_prices.select(F.col("id").alias("product_id"), F.col("new_price"))
    joined = orders.join(bounded_broadcast(change), "product_id", "left")
    amount = F.when(F.col("new_price").isNotNull(),
                    convert_amount("new_price", "quantity", rate)).otherwise(F.col("amount"))
    return joined.withColumn("amount", amount.cast("decimal(18,2)")).select(*ORDER_COLUMNS)


def duplicate_ids(tx: DataFrame) -> DataFrame:
    """Every repeat of a raw transaction id text after its first line in file order."""
    rows = tx.where(F.col("transaction_id").isNotNull())
    firsts = rows.groupBy("transaction_id").agg(F.min(F.struct(*_FILE_ORDER)).alias("_f"))
    joined = rows.join(firsts, "transaction_id")
    repeat = ~((F.col("_f.source_file") == F.col("source_file"))
               & (F.col("_f.line_no") == F.col("line_no")))
    return joined.where(repeat).select(
        "transaction_id", "source_file", "line_no",
        F.col("_f.source_file").alias("first_file"), F.col("_f.line_no").alias("first_line_no"))
