"""Declared schemas of every input and output table.

Sources are never inferred: CSV and JSON inputs are read against these types,
and Parquet inputs are checked against them before a job starts.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(28, 8)
TOTAL = T.DecimalType(38, 8)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Market data ---------------------------------------------------------------

BOOK_CATALOG = _struct(
    ("book", T.StringType()),
    ("base_currency", T.StringType()),
    ("quote_currency", T.StringType()),
    ("monitored", T.BooleanType()),
    ("price_decimals", T.IntegerType()),
)

ORDERBOOK_SNAPSHOTS = _struct(
    ("book", T.StringType()),
    ("captured_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("body", T.StringType()),
)

# The part of an order-book response the spread job reads. Prices stay text so
# that bad levels can be told apart from missing ones.
PRICE_LEVEL = _struct(("book", T.StringType()), ("price", T.StringType()), ("amount", T.StringType()))
ORDERBOOK_BODY = _struct(
    (
        "payload",
        _struct(
            ("asks", T.ArrayType(PRICE_LEVEL)),
            ("bids", T.ArrayType(PRICE_LEVEL)),
            ("updated_at", T.StringType()),
            ("sequence", T.StringType()),
        ),
    ),
)

SPREAD_OBSERVATION = _struct(
    ("orderbook_timestamp", T.TimestampType()),
    ("book", T.StringType()),
    ("bid", T.DoubleType()),
    ("ask", T.DoubleType()),
    ("spread", T.DoubleType()),
)

STAGED_SPREADS = _struct(
    ("file_name", T.StringType()),
    ("orderbook_timestamp", T.TimestampType()),
    ("book", T.StringType()),
    ("bid", T.DoubleType()),
    ("ask", T.DoubleType()),
    ("spread", T.DoubleType()),
    ("staged_at", T.TimestampType()),
)

LAKE_SPREADS = _struct(
    ("orderbook_timestamp", T.TimestampType()),
    ("book", T.StringType()),
    ("bid", T.DoubleType()),
    ("ask", T.DoubleType()),
    ("spread", T.DoubleType()),
    ("date", T.DateType()),
)

# Account activity ----------------------------------------------------------

TRANSACTIONS = _struct(
    ("id", T.LongType()),
    ("user_id", T.StringType()),
    ("event_timestamp", T.TimestampType()),
    ("tx_status", T.StringType()),
    ("currency", T.StringType()),
    ("amount", AMOUNT),
)

USER_EVENTS = _struct(
    ("id", T.LongType()),
    ("user_id", T.StringType()),
    ("event_timestamp", T.TimestampType()),
    ("event_name", T.StringType()),
)

USER_IDS = _struct(("user_id", T.StringType()))

# Warehouse -----------------------------------------------------------------

FCT_ACTIVE_USERS = _struct(
    ("rec_code", T.StringType()),
    ("user_id", T.StringType()),
    ("tx_id", T.LongType()),
    ("event_tstamp", T.TimestampType()),
    ("event_type", T.StringType()),
    ("event_status", T.StringType()),
    ("currency", T.StringType()),
    ("amount", AMOUNT),
    ("created_at", T.TimestampType()),
)

FCT_SYSTEM_ACTIVITY = _struct(
    ("rec_code", T.StringType()),
    ("user_id", T.StringType()),
    ("event_id", T.LongType()),
    ("event_tstamp", T.TimestampType()),
    ("event_type", T.StringType()),
    ("event_status", T.StringType()),
    ("created_at", T.TimestampType()),
)

DIM_USERS = _struct(
    ("user_id", T.StringType()),
    ("rec_code", T.StringType()),
    ("first_login_tstamp", T.TimestampType()),
    ("last_login_tstamp", T.TimestampType()),
    ("first_deposit_tstamp", T.TimestampType()),
    ("last_deposit_tstamp", T.TimestampType()),
    ("first_withdrawal_tstamp", T.TimestampType()),
    ("last_withdrawal_tstamp", T.TimestampType()),
    ("created_at", T.TimestampType()),
)

# Table name -> declared schema, for the readers and the quality report.
TABLES: dict[str, T.StructType] = {
    "book_catalog": BOOK_CATALOG,
    "orderbook_snapshots": ORDERBOOK_SNAPSHOTS,
    "staged_spreads": STAGED_SPREADS,
    "lake_spreads": LAKE_SPREADS,
    "deposits": TRANSACTIONS,
    "withdrawals": TRANSACTIONS,
    "user_events": USER_EVENTS,
    "user_ids": USER_IDS,
    "stored_active_users": FCT_ACTIVE_USERS,
    "stored_system_activity": FCT_SYSTEM_ACTIVITY,
    "stored_dim_users": DIM_USERS,
}
