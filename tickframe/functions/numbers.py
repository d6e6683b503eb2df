"""Number expressions that follow the exact binary value of a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double half-to-even on its exact binary value, as Python's ``round`` does.

    ``bround`` rounds the shortest decimal text of the double instead, so
    -5.87975 (stored just below the tie) would go to -5.8798 rather than
    -5.8797. ``format_number`` formats the exact value, half-even; the text
    is read back as a double.
    """
    x = F.col(x) if isinstance(x, str) else x
    text = F.regexp_replace(F.format_number(x, places), ",", "")
    return F.when(F.isnan(x), x).otherwise(text.cast("double"))
