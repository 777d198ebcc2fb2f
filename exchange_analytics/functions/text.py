"""String normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, newlines and no-break
# spaces alike. Spark's trim() removes only the ASCII space.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def normalize_label(col: Column | str) -> Column:
    """Strip surrounding white space and upper-case; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, _EDGE_WHITESPACE, ""))
