"""Numbers from export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent.  "1d", "NaN", "Infinity" and padded text do not match,
# although a plain cast would accept some of them.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_decimal(col: Column | str) -> Column:
    """A double when the whole text is a decimal number, else null.

    Values too large for a double would become infinity; they are null too.
    """
    c = F.col(col) if isinstance(col, str) else col
    value = c.try_cast("double")
    return F.when((F.abs(value) != F.lit(float("inf"))) & c.rlike(DECIMAL_TEXT), value)
