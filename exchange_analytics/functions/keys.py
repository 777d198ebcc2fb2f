"""Surrogate keys of the warehouse tables (lowercase hex MD5)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def surrogate_key(col: Column | str) -> Column:
    """MD5 of the value's text in its declared type; a NULL gives a NULL key.

    An id of 1 hashes the text ``1`` (never ``1.0``), so keys do not depend on
    how a source happened to be typed.
    """
    return F.md5(_c(col).cast("string"))


def composite_key(id_col: Column | str, type_col: Column | str) -> Column:
    """MD5 of the id's text followed directly by the event type.

    ``concat`` (not ``concat_ws``) keeps a NULL part NULL, so id-less rows do
    not all collapse onto one key.
    """
    return F.md5(F.concat(_c(id_col).cast("string"), _c(type_col)))
