"""Each query with reference SQL returns exactly what the SQL returns."""

import os

import pytest

from sql_compare import compare
from pitwall import jobs
from pitwall.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, dataset, name):
    raw_dir = os.path.join(data_dir, dataset)
    if not os.path.isdir(raw_dir):
        pytest.skip(f"no {dataset} tables")
    problems = compare(getattr(jobs, name)(spark, raw_dir), raw_dir, REFERENCE_SQL[name])
    assert not problems, "\n".join(problems)
