"""Display formatting of shares and itemsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(share) -> Column:
    """``0.3333`` -> ``"33.33%"``.

    100 * share rounded half-even to two decimals on the double's exact
    binary value, trailing zeros and point dropped. SQL ``format_number``
    with a ``#.##`` pattern formats exactly this way (2.675 -> "2.67").
    """
    c = F.col(share) if isinstance(share, str) else share
    return F.concat(F.call_function("format_number", c * F.lit(100.0), F.lit("#.##")), F.lit("%"))


def itemset_label(items) -> Column:
    """``["a", "b"]`` -> ``"{a, b}"``."""
    c = F.col(items) if isinstance(items, str) else items
    return F.concat(F.lit("{"), F.array_join(c, ", "), F.lit("}"))


def trend_message(tag, n) -> Column:
    """``("#a", 2)`` -> ``" #a (2)"``, the live feed's display line."""
    return F.format_string(" %s (%d)", tag, n)
