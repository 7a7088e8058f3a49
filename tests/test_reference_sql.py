"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from tests.compare import assert_same_rows
from tillbook.plans import jobs
from tillbook.plans.reference_sql import all_reference_sql

# Jobs whose row order is part of the result.
ORDERED = {"order_history", "order_history_desc", "product_search"}

CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["odd_dir", "sf_small"])
def test_job_matches_reference_sql(spark, request, tables, name, sql):
    folder = request.getfixturevalue(tables)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, sql, folder, ordered=name in ORDERED)
