"""Check that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from tests.support.compare import assert_rows_equal
from tideline.cli import discover_jobs
from tideline.queries import sql


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, data, name):
    result_df = discover_jobs()[name](spark, data_dir)
    expected = data.select(sql.body(name))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)
