"""Tests for serving metrics from the keyed table and from an external store."""

import json
import time

import pytest

from spintally.folders import Folder
from spintally.operators.items import coerce_serving_item
from spintally.sinks.serving import send_items
from tests.small_day import RUN_DATE
from tests.support import assert_rows, make_dataframe

DAY = str(RUN_DATE)
LOOSELY_TYPED_SCHEMA = (
    "track_genre string, listen_count string, avg_listening_time_per_user_ms double"
)


@pytest.mark.parametrize(
    ("throttled_s", "problem"), [(0.25, None), (3600, "gave up: slow down")]
)
def test_throttled_batch_retries_with_backoff_up_to_limit(spark, throttled_s, problem):
    attempt_times = []

    def write_with_throttling(items: list[dict]) -> None:
        attempt_times.append(time.monotonic())
        if attempt_times[-1] - attempt_times[0] < throttled_s:
            raise TimeoutError("slow down")

    items_df = coerce_serving_item(
        make_dataframe(
            spark, [("rock", "1", 1.0), ("jazz", "1", 1.0)], LOOSELY_TYPED_SCHEMA
        ).coalesce(1),
        RUN_DATE,
    )
    assert_rows(
        send_items(items_df, write_with_throttling, pauses_s=(0.1, 0.2)).select(
            "problem"
        ),
        [(problem,)] * 2,
    )


def test_path_without_scheme_resolves_to_qualified_uri_for_executors(spark, tmp_path):
    assert Folder(spark, f"{tmp_path}/a store").uri == (tmp_path / "a store").as_uri()
