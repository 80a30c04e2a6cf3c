"""Every report with a SQL cross-check equals it, on the smallest tables and on the odd ones.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from churnmart.plans import star
from tests.conftest import assert_same_rows

WAREHOUSE_CHECKED = [
    (star.ingest_staging_report, star.INGEST_STAGING_SQL),
    (star.source_fallback_report, star.SOURCE_FALLBACK_SQL),
    (star.promote_star_report, star.PROMOTE_STAR_SQL),
    (star.promote_restart_report, star.PROMOTE_RESTART_SQL),
    (star.reload_snapshot_report, star.RELOAD_SNAPSHOT_SQL),
    (star.stage_reconciliation_report, star.STAGE_RECONCILIATION_SQL),
    (star.check_foreign_keys_report, star.CHECK_FOREIGN_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", WAREHOUSE_CHECKED, ids=[q.__name__ for q, _ in WAREHOUSE_CHECKED])
def test_warehouse_query_matches_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)
