"""What an order of a given size really pays, from the depth of the order book."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exchange_analytics.functions import price_to_double, spread_pct
from exchange_analytics.functions.prices import is_valid_price
from exchange_analytics.plans.spreads import evaluate_snapshots, only_monitored
from exchange_analytics.sources import read_table

# Order sizes in units of the base currency.
ORDER_SIZES = (0.1, 1.0, 5.0)

# Amounts add up as decimals of this type. A level that offers more than it
# holds can fill any order, so its amount is cut to the largest one.
AMOUNT = "decimal(30,18)"
LARGEST_AMOUNT = 999_999_999_999


def _offers(levels: str, cheapest_first: bool) -> Column:
    """Levels with a usable amount, best price first."""
    usable = F.filter(levels, lambda lvl: is_valid_price(lvl["amount"]) & (lvl["amount"].try_cast("double") > 0))
    offers = F.transform(
        usable,
        lambda lvl: F.struct(
            price_to_double(lvl["price"]).alias("price"),
            F.when(lvl["amount"].try_cast("double") >= LARGEST_AMOUNT, F.lit(LARGEST_AMOUNT).cast(AMOUNT))
            .otherwise(lvl["amount"].try_cast(AMOUNT))
            .alias("amount"),
        ),
    )
    return F.sort_array(offers, asc=cheapest_first)


def average_price(offers: Column | str, size: Column) -> Column:
    """Average price per unit when ``size`` is filled from ``offers`` in order; NULL if they hold less."""

    def take(so_far: Column, offer: Column) -> Column:
        part = F.least(so_far["missing"], offer["amount"])
        share = part.cast("double") / size.cast("double")
        return F.struct(
            (so_far["missing"] - part).cast(AMOUNT).alias("missing"),
            (so_far["price"] + offer["price"] * share).alias("price"),
        )

    start = F.struct(size.alias("missing"), F.lit(0.0).alias("price"))
    return F.aggregate(offers, start, take, lambda end: F.when(end["missing"] == 0, end["price"]))


def effective_spreads(snapshots: DataFrame, sizes: Sequence[float] = ORDER_SIZES) -> DataFrame:
    """One row per accepted snapshot and order size, computed within the row (no shuffle)."""
    exact = [Decimal(str(size)) for size in sizes]
    if any(not 0 < size < LARGEST_AMOUNT for size in exact):
        raise ValueError(f"order sizes must lie between 0 and {LARGEST_AMOUNT}")
    books = evaluate_snapshots(snapshots, with_levels=True).where(F.col("reason").isNull())
    sorted_books = books.select(
        "orderbook_timestamp", "book", _offers("asks", True).alias("asks"), _offers("bids", False).alias("bids")
    )
    each_size = sorted_books.withColumn("size", F.explode(F.array(*[F.lit(size).cast(AMOUNT) for size in exact])))
    priced = each_size.select(
        "orderbook_timestamp",
        "book",
        F.col("size").cast("double").alias("order_size"),
        average_price("asks", F.col("size")).alias("buy_price"),
        average_price("bids", F.col("size")).alias("sell_price"),
    )
    return priced.withColumn("effective_spread", spread_pct("sell_price", "buy_price"))


def effective_spread_by_size(spark: SparkSession, tables_dir: str, sizes: Sequence[float] = ORDER_SIZES) -> DataFrame:
    """The spread that orders of several sizes pay in each monitored order book."""
    snapshots = read_table(spark, tables_dir, "orderbook_snapshots")
    return effective_spreads(only_monitored(snapshots, read_table(spark, tables_dir, "book_catalog")), sizes)
