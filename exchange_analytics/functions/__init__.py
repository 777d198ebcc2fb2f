"""Column helpers: every function returns a built-in Spark expression.

They are re-exported here so jobs can write ``from exchange_analytics import
functions as X`` and stay inside whole-stage code generation.
"""

from exchange_analytics.functions.keys import composite_key, surrogate_key
from exchange_analytics.functions.prices import (
    best_ask,
    best_bid,
    encode_observation,
    is_valid_price,
    parse_order_book,
    price_to_double,
    spread_pct,
)
from exchange_analytics.functions.text import normalize_label
from exchange_analytics.functions.times import (
    day_start,
    format_timestamp,
    load_stamp,
    lookback_bounds,
    month_start,
    parse_timestamp,
    ts_literal,
    utc_day,
    utc_floor,
    utc_hour_of_day,
    week_start,
)

__all__ = [
    "best_ask",
    "best_bid",
    "composite_key",
    "day_start",
    "encode_observation",
    "format_timestamp",
    "is_valid_price",
    "load_stamp",
    "lookback_bounds",
    "month_start",
    "normalize_label",
    "parse_order_book",
    "parse_timestamp",
    "price_to_double",
    "spread_pct",
    "surrogate_key",
    "ts_literal",
    "utc_day",
    "utc_floor",
    "utc_hour_of_day",
    "week_start",
]
