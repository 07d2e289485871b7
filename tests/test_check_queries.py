"""Data checks against their SQL statements."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import checks as CK

CASES = [
    (CK.primary_key_check, CK.PRIMARY_KEY_CHECK_SQL, False),
    (CK.foreign_key_check, CK.FOREIGN_KEY_CHECK_SQL, False),
    (CK.table_row_counts, CK.TABLE_ROW_COUNTS_SQL, False),
    (CK.topic_message_counts, CK.TOPIC_MESSAGE_COUNTS_SQL, False),
    (CK.catalog_inventory, CK.CATALOG_INVENTORY_SQL, False),
    (CK.meter_hour_coverage, CK.METER_HOUR_COVERAGE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir, ordered=ordered)
