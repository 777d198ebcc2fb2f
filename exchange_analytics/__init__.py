"""Spark-native analytics for a currency exchange.

Two families of jobs live here:

* market monitoring: order-book snapshots are reduced to one-second bid/ask
  spread observations, alerted on, and stored in a lake partitioned by book
  and day (batch and Structured Streaming);
* a user-activity warehouse: deposits, withdrawals and app events become two
  facts and a user dimension, refreshed with a lookback upsert, plus the
  business questions and reports built on them.

These jobs are expressed with DataFrames so that Catalyst plans the work;
the only Python that they run on executors is the ZIP source reader.
"""

__version__ = "0.1.0"
