"""Alert changes: the same whatever the batches, and in line with the alerts themselves."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from exchange_analytics import schemas
from exchange_analytics.plans import spreads
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_table
from exchange_analytics.streaming import alert_changes
from table_checks import assert_same_rows, compare_with_sql, tables_dir

ONCE = {"availableNow": True}
T = datetime(2024, 7, 3, 10, 0, 0)


def _run(spark, batches):
    work = new_workspace(spark, "test-alert-changes")
    for batch in batches:
        batch.write.mode("append").parquet(f"{work}/landing")
        alert_changes.start_alert_changes(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", trigger=ONCE).awaitTermination()
    return alert_changes.read_alert_changes(spark, f"{work}/out")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_the_statement_across_restarts(spark, scale):
    folder = tables_dir(scale)
    staged = read_table(spark, folder, "staged_spreads")
    # Rows are dealt by hash, so many writes come after later ones of their second.
    part = F.pmod(F.xxhash64(*staged.columns), F.lit(3))
    changes = _run(spark, [staged.where(part == k) for k in range(3)])
    compare_with_sql(changes, alert_changes.ALERT_CHANGES_SQL, folder, scale)
    alerts = spreads.spread_alerts(spark, folder).select("book", "orderbook_timestamp", "threshold")
    assert_same_rows(alert_changes.standing_alerts(changes).collect(), alerts.collect(), "standing alerts")


def test_each_kind_of_change(spark):
    """Made-up writes of one second: raised, withdrawn in part, corrected by a write of the same time."""

    def write(spread, hours, bid=99.0):
        return ("b-20240703_100000.json", T, "b", bid, 100.0, spread, T + timedelta(hours=hours))

    def told(*writes):
        rows = _run(spark, [spark.createDataFrame([w], schemas.STAGED_SPREADS) for w in writes]).collect()
        return sorted(((r.changed_at - T).seconds // 3600, r.threshold, r.change, r.spread) for r in rows)

    assert told(write(0.7, 1), write(0.7, 1), write(0.3, 2)) == [(1, 0.1, "raised", 0.7), (1, 0.5, "raised", 0.7), (2, 0.5, "withdrawn", 0.3)]
    # The second write of the same time counts, so nothing was ever raised.
    assert told(write(0.7, 1), write(0.05, 1, bid=99.5)) == []
    # An earlier write that comes late takes over the change.
    assert told(write(0.2, 2), write(0.3, 1)) == [(1, 0.1, "raised", 0.3)]
