"""Every job with an exact answer against its DuckDB statement, on the
small scale and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from oracle import compare_bags, duckdb_rows
from tradeledger.plans import queries as Q
from tradeledger.plans.reference_sql import reference_names, reference_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, data_dir, folder, name):
    root = str(data_dir / folder)
    df = getattr(Q, name)(spark, root)
    columns, expected = duckdb_rows(root, reference_sql(name))
    assert df.columns == columns
    assert compare_bags([tuple(r) for r in df.collect()], expected) == []
