"""Typed sources: CSV snapshots bind by header name, whatever the column order."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_checks import tables_dir
from exchange_analytics import schemas
from exchange_analytics.functions import encode_observation
from exchange_analytics.plans import questions
from exchange_analytics.plans.export import write_csv_table
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import SchemaMismatch, read_csv_table, read_table


def test_csv_snapshot_binds_by_name_with_extra_columns(spark):
    folder = tables_dir("odd")
    deposits = read_table(spark, folder, "deposits")
    root = new_workspace(spark, "test-csv")
    shuffled = deposits.select("amount", "currency", F.lit("x").alias("extra"), "tx_status", "event_timestamp",
                               "user_id", "id")
    write_csv_table(shuffled, f"{root}/deposits.csv")
    back = read_csv_table(spark, f"{root}/deposits.csv", schemas.TRANSACTIONS)
    assert back.columns == [f.name for f in schemas.TRANSACTIONS.fields]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, deposits.collect()), key=repr)


def test_jobs_read_csv_snapshots_when_no_parquet(spark):
    folder = tables_dir("sf0.001")
    root = new_workspace(spark, "test-csv-jobs")
    for name in ("deposits", "withdrawals", "user_events", "user_ids"):
        write_csv_table(read_table(spark, folder, name), f"{root}/{name}.csv")
    assert questions.active_users_on_day(spark, root).collect() == questions.active_users_on_day(spark, folder).collect()


def test_other_timestamp_text_and_missing_columns(spark):
    root = new_workspace(spark, "test-csv-ts").replace("file:", "")
    os.makedirs(root, exist_ok=True)
    # Made up for the test: ISO text and a junk timestamp, columns out of order.
    with open(os.path.join(root, "events.csv"), "w") as fh:
        fh.write("event_name,id,event_timestamp,user_id\nlogin,1,2024-07-01T10:00:00,u1\nlogin,2,junk,u2\n")
    rows = read_csv_table(spark, os.path.join(root, "events.csv"), schemas.USER_EVENTS).orderBy("id").collect()
    assert rows[0]["event_timestamp"] is not None and rows[1]["event_timestamp"] is None
    try:
        read_csv_table(spark, os.path.join(root, "events.csv"), schemas.TRANSACTIONS)
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("missing columns must be reported")


def test_encode_observation(spark):
    from datetime import datetime

    df = spark.createDataFrame([(datetime(2024, 7, 7, 19, 50, 10), "btc_mxn", 2999010.0, 3000000.0, 0.033)],
                               schemas.SPREAD_OBSERVATION)
    assert df.select(encode_observation()).first()[0] == (
        '{"orderbook_timestamp":"2024-07-07 19:50:10","book":"btc_mxn","bid":2999010.0,"ask":3000000.0,"spread":0.033}'
    )
