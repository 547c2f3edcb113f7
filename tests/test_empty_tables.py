"""Check that every query runs successfully on empty tables."""

import pytest

from spintally.queries import available_queries

QUERIES = available_queries()

# Expected row counts for the queries that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "daily_run_statuses": 5,
    "expected_load_outcome": 1,
    "input_column_profile": 13,
    "validation_row_counts": 5,
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    assert result.num_columns and result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
