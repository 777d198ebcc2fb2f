"""Activity snapshots of a few made-up rows, worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from exchange_analytics import schemas
from exchange_analytics.plans.snapshots import activity_snapshots


def _at(month, day, hour=0):
    return datetime(2024, month, day, hour)


def test_rows_count_from_the_next_moment_on_and_only_their_latest_version(spark):
    events = [
        (1, "ann", _at(3, 1), "login"),  # exactly at the first moment: only later ones see it
        (1, "ann", _at(3, 1), "login"),
        (2, "bob", _at(2, 20), "login"),
        (2, "cid", _at(3, 5), "login"),  # id 2 belongs to cid from here on
        (3, "ann", _at(2, 1), "Login"),
        (4, None, _at(2, 1), "login"),
        (5, "ann", None, "login"),
    ]
    deposits = [(1, "ann", _at(1, 31), "failed", "mxn", None), (2, "dot", _at(3, 1, 9), "complete", "btc", None)]
    moments = [datetime(2024, 3, 1, tzinfo=timezone.utc), datetime(2024, 3, 8, 12, tzinfo=timezone.utc)]
    got = activity_snapshots(
        spark.createDataFrame(events, schemas.USER_EVENTS),
        spark.createDataFrame(deposits, schemas.TRANSACTIONS),
        spark.createDataFrame([], schemas.TRANSACTIONS),
        moments,
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (_at(3, 1), "ann", 0, 1, 0, 1, _at(1, 31)),
        (_at(3, 1), "bob", 1, 0, 0, 1, _at(2, 20)),
        (_at(3, 8, 12), "ann", 1, 0, 0, 1, _at(3, 1)),
        (_at(3, 8, 12), "cid", 1, 0, 0, 1, _at(3, 5)),
        (_at(3, 8, 12), "dot", 0, 1, 0, 1, _at(3, 1, 9)),
    ]


def test_moments_are_needed(spark):
    empty = spark.createDataFrame([], schemas.TRANSACTIONS)
    with pytest.raises(ValueError):
        activity_snapshots(spark.createDataFrame([], schemas.USER_EVENTS), empty, empty, [])
