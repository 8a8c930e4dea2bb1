"""Each report with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stormcart.plans import jobs, reports
from stormcart.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_rows

REPORTS = {name: getattr(reports, name, None) or getattr(jobs, name) for name in REFERENCE_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_report_matches_reference(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = REPORTS[name](spark, data_dir)
    rows = df.collect()
    cols, ref = duckdb_rows(data_dir, REFERENCE_SQL[name])
    assert_same_rows(df.columns, rows, cols, ref)
