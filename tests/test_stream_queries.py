"""Streaming jobs against their SQL statements."""

import pytest

from tests.oracle import assert_matches
from urbanlake.plans import streams as ST

CASES = [
    (ST.lake_stream_ingest, ST.LAKE_STREAM_INGEST_SQL, False),
    (ST.live_energy_status, ST.LIVE_ENERGY_STATUS_SQL, False),
    (ST.live_energy_window, ST.LIVE_ENERGY_WINDOW_SQL, False),
    (ST.live_traffic_window, ST.LIVE_TRAFFIC_WINDOW_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, query, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches(query(spark, data_dir), sql, data_dir, ordered=ordered)
