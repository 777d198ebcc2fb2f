"""Churn scores: features on hand-built rows and held-out ranking quality."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from table_checks import tables_dir
from exchange_analytics.plans import churn
from exchange_analytics.plans.facts import activity_rows, load_sources


def test_features_and_label(spark):
    act = spark.createDataFrame(
        [("u1", "DEPOSIT", datetime(2024, 6, 20)), ("u1", "LOGIN", datetime(2024, 6, 25)),
         ("u1", "WITHDRAWAL", datetime(2024, 7, 10)), ("u2", "DEPOSIT", datetime(2024, 3, 1))],
        "user_id string, event_type string, event_tstamp timestamp",
    )
    users = spark.createDataFrame([("u3",)], "user_id string")
    got = {r["user_id"]: r for r in churn.user_features(act, users, "2024-07-01").collect()}
    assert set(got) == {"u1", "u2", "u3"}
    assert got["u1"]["days_since_tx"] == 11.0 and got["u1"]["n_tx_30d"] == 1.0 and got["u1"]["churned"] == 0.0
    assert got["u2"]["churned"] == 1.0 and got["u2"]["n_tx_30d"] == 0.0
    assert got["u3"]["has_tx"] == 0.0 and got["u3"]["days_since_tx"] == churn.NEVER


def test_held_out_window_ranks_churners(spark):
    s = load_sources(spark, tables_dir("sf0.1"))
    act = activity_rows(s["user_events"], s["deposits"], s["withdrawals"])
    assembler, model = churn.train_model(churn.user_features(act, s["user_ids"], "2024-06-01"))
    held_out = churn.user_features(act, s["user_ids"], "2024-07-01")
    scored = churn.score(assembler, model, held_out).join(held_out.select("user_id", "churned"), "user_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="churned").evaluate(scored)
    assert auc > 0.75
