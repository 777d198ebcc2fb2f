"""Reusable DataFrame operators: dedupe, upserts, ordered sequences, counts."""

from exchange_analytics.operators.dedupe import current_transactions, latest_per_key
from exchange_analytics.operators.merge import prefer_new, upsert, upsert_coalesce, upsert_extrema, upsert_latest
from exchange_analytics.operators.sequences import (
    chain_segments,
    consecutive_runs,
    gap_sessions,
    trailing_window,
)

__all__ = [
    "chain_segments",
    "consecutive_runs",
    "current_transactions",
    "gap_sessions",
    "latest_per_key",
    "prefer_new",
    "trailing_window",
    "upsert",
    "upsert_coalesce",
    "upsert_extrema",
    "upsert_latest",
]
