"""File readers and writers on files written by the tests."""

import json
import os
from urbanlake.schemas import flat_schema
from urbanlake.sources.sinks import  normalise_table_name

TX = flat_schema("transaction_id string, customer_id string, product_id string, quantity string, "
                 "transaction_date string, branch string")


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_table_names_are_normalised():
    assert normalise_table_name("Energy Readings-2026") == "energy_readings_2026"
