"""Every query stated as SQL returns exactly what DuckDB computes from that SQL over the same raw tables."""

import os

import pytest

from ledgerline import queries as Q
from ledgerline.plans import approx, quality

from .conftest import DATA_ROOT
from .sql_check import assert_matches_sql

# The odd folder holds NULLs, repeated rows and repeated keys in every feed.
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(DATA_ROOT, f))]
if not os.path.isdir(os.path.join(DATA_ROOT, "odd")) and os.path.isdir(os.path.join(DATA_ROOT, "..", "odd")):
    FOLDERS.append(os.path.join("..", "odd"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_records_match_their_sql_apart_from_write_time(spark, folder):
    raw_dir = os.path.join(DATA_ROOT, folder)
    columns = ["table_name", "rule_name", "rejected_reason", "row_data"]
    assert_matches_sql(Q.audit_rejected_rows(spark, raw_dir), quality.AUDIT_RECORDS_SQL, raw_dir, columns=columns)
