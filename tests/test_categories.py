"""Stored category numbers: against SQL, and on made-up ids."""

import pytest
from urbanlake.operators.categories import encode_categories, number_categories


def test_unseen_values_share_the_next_free_index(spark):
    seen = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", None), ("", "y"), (" b", "y")], "one string, two string")
    numbering = number_categories({"d": (seen, ("one", "two"))})
    assert {(r.column_name, r.value): r.category_index for r in numbering.collect()} == {
        ("one", "b"): 0, ("one", ""): 1, ("one", " b"): 2, ("one", "a"): 3, ("two", "x"): 0, ("two", "y"): 1}
    fresh = spark.createDataFrame([("a", "new"), ("c", None), ("d", "y")], "one string, two string")
    found = {r.one: (r.one_idx, r.two_idx) for r in encode_categories(fresh, numbering, "d", ("one", "two")).collect()}
    assert found == {"a": (3, 2), "c": (4, None), "d": (4, 1)}
