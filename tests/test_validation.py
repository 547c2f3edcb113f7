"""Tests for the validation job, using one day of data with hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import rand
from spintally.operators.validation import validate
from spintally.plans.validation import JOB_NAME, run_validation
from spintally.sources.dataset import read_table
from tests.support import rows_of


def test_validation_is_invariant_to_row_order_and_duplicates(spark, data_dir):
    input_dfs = [
        read_table(spark, data_dir, name) for name in ("streams", "users", "songs")
    ]
    shuffled_dfs = [
        df.union(df).repartition(5).sortWithinPartitions(rand(1)) for df in input_dfs
    ]
    expected = validate(*input_dfs)
    actual = validate(*shuffled_dfs)

    assert rows_of(expected.plays.rows) == rows_of(actual.plays.rows)
    assert all(
        rows_of(df) == rows_of(actual.rejects[name])
        for name, df in expected.dimension_rejects.items()
    )
