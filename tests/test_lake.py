"""Lake sinks and sources: formats, partition layout, reruns and compaction."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, tables_dir
from exchange_analytics import schemas
from exchange_analytics.plans import lake
from exchange_analytics.plans.storage import data_files
from exchange_analytics.session import new_workspace
from exchange_analytics.sources import read_lake, read_table


def _files_by_partition(spark, root):
    parts = {}
    for f in data_files(spark, root):
        key = "/".join(p for p in f.split("/") if p.startswith(("book=", "date=")))
        parts.setdefault(key, []).append(f)
    return parts


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_load_is_idempotent_and_touches_only_its_partitions(spark, fmt):
    folder = tables_dir("sf0.01")
    root = f"{new_workspace(spark, 'test-lake')}/spreads"
    lake.seed_lake(spark, folder, root, fmt)
    before = _files_by_partition(spark, root)
    loaded = sorted(map(tuple, lake.load_spread_lake(spark, folder, root, fmt).collect()))
    after = _files_by_partition(spark, root)
    staged_parts = {
        f"book={r[0]}/date={r[1]}"
        for r in lake.latest_with_date(read_table(spark, folder, "staged_spreads"), read_table(spark, folder, "book_catalog"))
        .select("book", "date").distinct().collect()
    }
    for key, files in before.items():
        if key not in staged_parts:
            assert after[key] == files
    for key in staged_parts:
        assert len(after[key]) == 1
    again = sorted(map(tuple, lake.load_spread_lake(spark, folder, root, fmt).collect()))
    assert again == loaded


def test_formats_read_back_the_same_values(spark):
    folder = tables_dir("odd")
    csv = lake.load_spread_lake(spark, folder, None, "csv").collect()
    parquet = lake.load_spread_lake(spark, folder, None, "parquet").collect()
    assert_same_rows([tuple(r) for r in csv], [tuple(r) for r in parquet], "csv vs parquet")


def test_unknown_format_fails_before_writing(spark):
    root = f"{new_workspace(spark, 'test-lake')}/spreads"
    with pytest.raises(ValueError):
        lake.load_spread_lake(spark, tables_dir("sf0.001"), root, "orc")
    assert not data_files(spark, root)


def test_compaction_leaves_one_file_per_partition(spark):
    folder = tables_dir("sf0.01")
    root = f"{new_workspace(spark, 'test-lake')}/spreads"
    rows = read_table(spark, folder, "lake_spreads")
    # Many small files per partition, as repeated small appends leave them.
    for k in range(4):
        (rows.where(F.pmod(F.unix_seconds("orderbook_timestamp"), F.lit(4)) == k)
         .write.mode("append").partitionBy("book", "date").option("header", True)
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX").csv(root))
    assert any(len(v) > 1 for v in _files_by_partition(spark, root).values())
    expected = [tuple(r) for r in rows.collect()]
    result = lake.compact_lake_partitions(spark, folder, root, "csv")
    assert_same_rows([tuple(r) for r in result.collect()], expected, "compacted")
    assert all(len(v) == 1 for v in _files_by_partition(spark, root).values())


def test_partition_read_prunes_the_listing(spark):
    folder = tables_dir("sf0.1")
    root = f"{new_workspace(spark, 'test-lake')}/spreads"
    lake.seed_lake(spark, folder, root, "parquet")
    df = read_lake(spark, root, "parquet", book="eth_btc", day="2024-06-26")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "eth_btc" in plan
    assert df.count() == 1849


def test_csv_lake_binds_columns_by_name(spark):
    root = new_workspace(spark, "test-lake-order")
    path = os.path.join(root.replace("file:", ""), "book=b", "date=2024-07-01")
    os.makedirs(path, exist_ok=True)
    # Made up for the test: a partition file that also carries the book
    # column, with its columns in another order.
    with open(os.path.join(path, "b.csv"), "w") as fh:
        fh.write("spread,book,ask,bid,orderbook_timestamp\n1.0,b,100.0,99.0,2024-07-01 10:00:00\n")
    row = read_lake(spark, root, "csv").first()
    assert (row["bid"], row["ask"], row["spread"], row["book"]) == (99.0, 100.0, 1.0, "b")


def test_load_appends_to_existing_partition_once_per_file(spark):
    root = f"{new_workspace(spark, 'test-lake-append')}/spreads"
    t = datetime(2024, 7, 1, 12, 0, 0)
    lake_rows = [(t, "b1", 99.0, 100.0, 1.0, t.date()), (t, "b1", 99.0, 100.0, 1.0, t.date())]
    lake.write_lake(spark.createDataFrame(lake_rows, schemas.LAKE_SPREADS), root, "csv", mode="overwrite")
    staged = spark.createDataFrame(
        [
            ("b1-20240701_120000.json", t, "b1", 99.0, 100.0, 1.0, t),  # equal to a lake row: added again
            ("b1-20240701_120001.json", t.replace(second=1), "b1", 98.0, 100.0, 2.0, t),
            ("b1-20240701_120001.json", t.replace(second=1), "b1", 97.0, 100.0, 3.0, t.replace(minute=5)),
            ("b1-20240702_000000.json", datetime(2024, 7, 2), "b1", 1.0, 2.0, 50.0, t),
            ("b9-20240701_120000.json", t, "b9", 1.0, 2.0, 50.0, t),  # not monitored
        ],
        schemas.STAGED_SPREADS,
    )
    catalog = spark.createDataFrame([("b1", "b", "q", True, 2), ("b9", "b", "q", False, 2)], schemas.BOOK_CATALOG)
    loader = lake.LakeLoader(spark, root, "csv")
    for _ in range(2):  # the second load must add nothing
        loader.load(staged, catalog)
    got = [tuple(r) for r in read_lake(spark, root, "csv").collect()]
    expected = lake_rows + [
        (t, "b1", 99.0, 100.0, 1.0, t.date()),
        (t.replace(second=1), "b1", 97.0, 100.0, 3.0, t.date()),
        (datetime(2024, 7, 2), "b1", 1.0, 2.0, 50.0, datetime(2024, 7, 2).date()),
    ]
    assert_same_rows(got, expected, "appended lake")
    assert all(len(v) == 1 for v in _files_by_partition(spark, root).values())


def test_load_reports_touched_partitions(spark):
    folder = tables_dir("sf0.001")
    root = f"{new_workspace(spark, 'test-lake-report')}/spreads"
    lake.load_spread_lake(spark, folder, root, "parquet")
    logged = {(r[0], r[1]) for r in spark.read.parquet(f"{root}/_loader/loads").select("book", "date").collect()}
    staged = {(r[0], r[1]) for r in lake.latest_with_date(read_table(spark, folder, "staged_spreads"),
                                                          read_table(spark, folder, "book_catalog"))
              .select("book", "date").distinct().collect()}
    assert logged == staged and logged


STEPS = ["before publishing", "after publishing", "while writing", "before logging"]


@pytest.mark.parametrize("step", STEPS)
def test_stopped_load_is_completed_and_equal_rows_of_others_stay(spark, monkeypatch, step):
    """Rows made up for the test; others hold a row equal to a staged one, and add another during the stop."""
    root = f"{new_workspace(spark, 'test-lake-stop')}/spreads"
    t = datetime(2024, 7, 1, 12)

    def own(second, bid):
        return ("f", t.replace(second=second), "b1", bid, 100.0, 1.0, t)

    def other(second, bid, book="b1"):
        return (t.replace(second=second), book, bid, 100.0, 1.0, t.date())

    def append(*rows):
        lake.write_lake(spark.createDataFrame(rows, schemas.LAKE_SPREADS), root)

    def read():
        return sorted(map(tuple, read_lake(spark, root).collect()))

    catalog = spark.createDataFrame([("b1", "b", "q", True, 2), ("b2", "b", "q", True, 2)], schemas.BOOK_CATALOG)
    staged = spark.createDataFrame([own(0, 99.0), own(1, 98.0), ("g", t, "b2", 9.0, 10.0, 1.0, t)], schemas.STAGED_SPREADS)
    append(other(0, 99.0), other(0, 99.0))
    lake.LakeLoader(spark, root).load(spark.createDataFrame([own(0, 99.0)], schemas.STAGED_SPREADS), catalog)
    append(other(1, 98.0))

    def stop(*args, **kwargs):
        raise OSError("stopped for the test")

    def write_part(df, *args, **kwargs):
        write_lake(df.where("book = 'b2'"), *args, **kwargs)
        stop()

    write_lake = lake.write_lake
    with monkeypatch.context() as patched:
        if step == "before publishing":
            patched.setattr(lake, "publish", stop)
        elif step == "before logging":
            patched.setattr(F, "current_timestamp", stop)
        else:
            patched.setattr(lake, "write_lake", stop if step == "after publishing" else write_part)
        with pytest.raises(OSError, match="stopped"):
            lake.LakeLoader(spark, root).load(staged, catalog)
    append(other(2, 97.0), other(0, 99.0))
    expected = sorted([other(0, 99.0)] * 4 + [other(1, 98.0)] * 2 + [other(2, 97.0), (t, "b2", 9.0, 10.0, 1.0, t.date())])
    for _ in range(2):
        lake.LakeLoader(spark, root).load(staged, catalog)
        assert read() == expected
    lake.compact_lake(spark, root)
    assert read() == expected and all(len(v) == 1 for v in _files_by_partition(spark, root).values())
    lake.LakeLoader(spark, root).load(staged, catalog)
    assert read() == expected


def test_rebuilt_partitions_hold_only_new_observations(spark):
    """Responses and lake rows made up for the test; a staged file was loaded before."""
    import json

    folder, root = new_workspace(spark, "test-tables"), f"{new_workspace(spark, 'test-rebuild')}/spreads"
    t = datetime(2024, 7, 1, 12)

    def response(moment, bid):
        side = {"bids": [{"price": str(bid), "amount": "1"}], "asks": [{"price": "100", "amount": "1"}]}
        return ("btc_mxn", moment, moment, json.dumps({"success": True, "payload": side}))

    bodies = [response(t, 90), response(t + timedelta(days=1), 80), response(t + timedelta(days=9), 70), ("btc_mxn", t + timedelta(days=2), t, None)]
    spark.createDataFrame(bodies, schemas.ORDERBOOK_SNAPSHOTS).write.parquet(f"{folder}/orderbook_snapshots.parquet")
    catalog = spark.createDataFrame([("btc_mxn", "btc", "mxn", True, 2), ("usd_mxn", "usd", "mxn", True, 2)], schemas.BOOK_CATALOG)
    catalog.write.parquet(f"{folder}/book_catalog.parquet")
    old = [(t + timedelta(days=n), book, 1.0, 2.0, 50.0, (t + timedelta(days=n)).date()) for n in range(3) for book in ("btc_mxn", "usd_mxn")] * 2
    spark.createDataFrame(old, schemas.LAKE_SPREADS).write.parquet(f"{folder}/lake_spreads.parquet")
    lake.seed_lake(spark, folder, root)
    staged = spark.createDataFrame([("f", t + timedelta(seconds=5), "btc_mxn", 3.0, 4.0, 25.0, t)], schemas.STAGED_SPREADS)
    lake.LakeLoader(spark, root).load(staged, catalog)
    new = [(t, "btc_mxn", 90.0, 100.0, 10.0, t.date()), (t + timedelta(days=1), "btc_mxn", 80.0, 100.0, 20.0, t.date() + timedelta(days=1))]
    expected = sorted([row for row in old if (row[1], row[5]) not in {(n[1], n[5]) for n in new}] + new)
    for _ in range(2):
        assert sorted(map(tuple, lake.rebuild_lake_partitions(spark, folder, root).collect())) == expected
    lake.compact_lake(spark, root)
    assert sorted(map(tuple, read_lake(spark, root).collect())) == expected
