"""Order loads on small hand-made transaction files."""

import datetime as dt
from decimal import Decimal

from urbanlake.operators import orders as O

TX = ("transaction_id string, customer_id string, product_id string, quantity string, "
      "transaction_date string, branch string, source_file string, line_no int, "
      "file_modified timestamp_ntz")
T0 = dt.datetime(2026, 3, 29, 18)


def _tx(tid, pid="1", qty="2", date="2026-03-05 10:00:00", cid="1", f="transactions_01_1.csv",
        line=1, mod=T0, branch="Riverside"):
    return (tid, cid, pid, qty, date, branch, f, line, mod)


def _frames(spark, rows):
    # Made-up catalogue and customers for the test.
    products = spark.createDataFrame([(1, "Tea", 27.15), (2, "Rice", 0.1)],
                                     "id long, name string, price double")
    customers = spark.createDataFrame([(1, "Nour", None, "x"), (2, "Sam ", "Li", "y")],
                                      "id long, first_name string, last_name string, "
                                      "address string")
    return spark.createDataFrame(rows, TX), products, customers


def test_first_valid_line_wins_in_text_file_order(spark):
    rows = [
        _tx("10", qty="1.5", f="transactions_01_10.csv", line=1),   # invalid: cannot claim
        _tx("10", qty="3", f="transactions_01_10.csv", line=2),     # first valid (_10 < _2)
        _tx("10", qty="4", f="transactions_01_2.csv", line=1),
        _tx("11", pid="3", f="transactions_01_2.csv", line=2),      # unknown product
        _tx("12", cid="9", pid="2", f="transactions_01_2.csv", line=3),  # unknown customer
        _tx("", f="transactions_01_2.csv", line=4),                 # empty id
        _tx("13", date="2026-13-45 10:00:00", f="transactions_01_2.csv", line=5),
        _tx("14", cid="2", f="new_transactions_01.csv", line=1),    # not a full-load file
    ]
    tx, products, customers = _frames(spark, rows)
    orders = {r["transaction_id"]: r for r in O.load_orders(tx, products, customers).collect()}
    assert set(orders) == {10, 12}
    assert orders[10]["quantity"] == 3 and orders[10]["amount"] == Decimal("3868.88")
    assert orders[10]["customer_full_name"] == "Nour "
    assert orders[12]["customer_full_name"] == "Unknown"
    assert orders[12]["amount"] == Decimal("9.50") and orders[12]["transaction_date_key"] == 20260305
    status = {(r["source_file"], r["line_no"]): r["status"]
              for r in O.rejected_lines(tx, products).collect()}
    assert status[("transactions_01_10.csv", 1)] == "bad_field"
    assert status[("transactions_01_10.csv", 2)] == "accepted"
    assert status[("transactions_01_2.csv", 1)] == "duplicate"
    assert status[("transactions_01_2.csv", 2)] == "unknown_product"
    assert len(status) == 7
    dups = O.duplicate_ids(tx).collect()
    assert sorted((r["transaction_id"], r["source_file"], r["line_no"], r["first_file"])
                  for r in dups) == [
        ("10", "transactions_01_10.csv", 2, "transactions_01_10.csv"),
        ("10", "transactions_01_2.csv", 1, "transactions_01_10.csv")]


def test_delta_load_ignores_late_low_ids_and_is_idempotent(spark):
    rows = [_tx("5"), _tx("7", line=2),
            _tx("6", f="new_transactions_01.csv", line=1),      # late low id
            _tx("7", qty="9", f="new_transactions_01.csv", line=2),  # edit of a loaded id
            _tx("8", f="new_transactions_01.csv", line=3),
            _tx("8", qty="5", f="new_transactions_01.csv", line=4)]
    tx, products, customers = _frames(spark, rows)
    base = O.load_orders(tx, products, customers).cache()
    after = O.load_orders_delta(base, tx, products, customers).cache()
    got = {r["transaction_id"]: r["quantity"] for r in after.collect()}
    assert got == {5: 2, 7: 2, 8: 2}
    again = O.load_orders_delta(after, tx, products, customers)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    empty = base.limit(0)
    assert {r["transaction_id"] for r in O.load_orders_delta(empty, tx, products,
                                                            customers).collect()} == {5, 6, 7, 8}


def test_upsert_takes_newest_file_and_last_valid_line(spark):
    newer = T0 + dt.timedelta(days=1)
    rows = [_tx("5"), _tx("7", line=2),
            _tx("7", qty="8", f="mixed_transactions_01_a.csv", line=1, mod=newer),
            _tx("7", qty="9", f="mixed_transactions_01_a.csv", line=2, mod=newer),
            _tx("7", qty="x", f="mixed_transactions_01_a.csv", line=3, mod=newer),
            _tx("9", f="mixed_transactions_01_a.csv", line=4, mod=newer),
            _tx("5", qty="1", f="mixed_transactions_01_b.csv", line=1, mod=T0)]
    tx, products, customers = _frames(spark, rows)
    base = O.load_orders(tx, products, customers).cache()
    merged = O.upsert_orders(base, tx, products, customers).cache()
    got = {r["transaction_id"]: r["quantity"] for r in merged.collect()}
    assert got == {5: 2, 7: 9, 9: 2}
    twice = O.upsert_orders(merged, tx, products, customers)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


def test_reprice_restates_all_orders_of_changed_products(spark):
    rows = [_tx("1"), _tx("2", pid="2", line=2)]
    tx, products, customers = _frames(spark, rows)
    orders = O.load_orders(tx, products, customers)
    changes = spark.createDataFrame([(1, Decimal("31.22"))], "id long, new_price decimal(18,2)")
    got = {r["transaction_id"]: r["amount"] for r in O.reprice_orders(orders, changes).collect()}
    assert got == {1: Decimal("2965.90"), 2: Decimal("9.50")}
    catalog = {r["id"]: r["price"] for r in O.reprice_catalog(products, changes).collect()}
    assert catalog == {1: 31.22, 2: 0.1}
