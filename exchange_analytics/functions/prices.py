"""Order-book expressions: parsing responses, best prices and the spread."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exchange_analytics.schemas import ORDERBOOK_BODY

CORRUPT_FIELD = "_corrupt_body"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Decimal text: optional sign, digits with an optional fraction (or a bare
# fraction). Excludes NaN, Infinity, exponents, blanks and lone signs.
_DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_order_book(body: Column | str) -> Column:
    """Decode a response body into ``struct<payload, _corrupt_body>``.

    A body that is not valid JSON keeps its text in ``_corrupt_body``; a NULL
    body gives a NULL struct.
    """
    schema = T.StructType(ORDERBOOK_BODY.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])
    return F.from_json(_c(body), schema, {**STRICT, "columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"})


def is_one_document(body: Column | str) -> Column:
    """True when the text is exactly one valid JSON document, with nothing after it.

    Inside brackets, text after the document breaks the list and a second
    document makes it longer.
    """
    listed = F.from_json(F.concat(F.lit("["), _c(body), F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.size(listed) == 1, F.lit(False))


def price_to_double(price: Column | str) -> Column:
    """A price's text as a double; NULL unless it is finite decimal text."""
    p = _c(price)
    value = p.try_cast("double")
    return F.when(is_valid_price(p), value)


def is_valid_price(price: Column | str) -> Column:
    """True when the text is decimal and its double value is finite."""
    p = _c(price)
    value = p.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.coalesce(p.rlike(_DECIMAL_TEXT) & finite, F.lit(False))


def best_bid(levels: Column | str) -> Column:
    """Numerically highest price among the levels (level order does not matter)."""
    return F.array_max(F.transform(_c(levels), lambda lvl: price_to_double(lvl["price"])))


def best_ask(levels: Column | str) -> Column:
    """Numerically lowest price among the levels."""
    return F.array_min(F.transform(_c(levels), lambda lvl: price_to_double(lvl["price"])))


def spread_pct(bid: Column | str, ask: Column | str) -> Column:
    """Spread as a percentage of the ask: ``((ask - bid) * 100) / ask``.

    Unrounded, 0 for a locked book and negative for a crossed one. Multiplying
    before dividing keeps results bit-identical to the collector's; a zero ask
    gives NULL rather than an error.
    """
    b, a = _c(bid), _c(ask)
    return F.try_divide((a - b) * F.lit(100.0), a)


def encode_observation(
    ts: Column | str = "orderbook_timestamp",
    book: Column | str = "book",
    bid: Column | str = "bid",
    ask: Column | str = "ask",
    spread: Column | str = "spread",
) -> Column:
    """One observation as a JSON record (the staged file's content)."""
    return F.to_json(
        F.struct(
            F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss").alias("orderbook_timestamp"),
            _c(book).alias("book"),
            _c(bid).alias("bid"),
            _c(ask).alias("ask"),
            _c(spread).alias("spread"),
        )
    )
