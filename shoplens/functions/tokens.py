"""Missing-value tokens of the raw exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value, case-sensitive text that a CSV export uses for "no value"
# (the default missing-value list of the pandas CSV reader), plus "".
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def null_if_missing(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null when the whole value is one of ``tokens``; otherwise unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*tokens), c)
