"""Every report that has a plain-SQL statement must match it in DuckDB over the same tables."""

import pytest

from shelfscope.operators import reference_sql, reference_sql_names
from shelfscope.plans import jobs
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

NAMES = reference_sql_names()


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_mid, con, name):
    df = getattr(jobs, name)(spark, sf_mid)
    cols = df.columns
    s_rows = rows_of_spark(df, cols)
    d_rows = rows_of_duck(con, reference_sql(name), cols)
    assert s_rows or not d_rows, f"{name} is empty"
    assert_same(s_rows, d_rows, cols)
