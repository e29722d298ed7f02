"""Every exactly-defined job equals its DuckDB statement on the odd-row tables and the smallest scale."""

import pytest

from restock import queries
from restock.operators import expected_planning_sql, expected_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

BY_QUERY = {**expected_sql.BY_QUERY, **expected_planning_sql.BY_QUERY}
NAMES = sorted(BY_QUERY)


@pytest.fixture(scope="module")
def duck_by_dir(tables):
    return {k: duck(v) for k, v in tables.items()}


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected(spark, tables, duck_by_dir, name, which):
    got = spark_rows(getattr(queries, name)(spark, tables[which]))
    want = duck_rows(duck_by_dir[which], BY_QUERY[name])
    assert_same_rows(got, want)
