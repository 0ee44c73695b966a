"""Date parsing for exports that mix several hand-written formats.

Each pattern is a full-match regular expression with named year, month and
day groups; a value that matches is rewritten as ISO text and cast, which
rejects impossible days such as 30 February.  A value matching no pattern, or
giving no real day, is null and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (name, regex, group order) of the order-date patterns, tried in this order:
# yyyy-M-d, M/d/yyyy, d-M-yyyy, yyyy/M/d.  Month and day take one or two
# digits, the year exactly four.
ORDER_DATE_PATTERNS = (
    ("yyyy-M-d", r"^(\d{4})-(\d{1,2})-(\d{1,2})\z", ("y", "m", "d")),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", ("m", "d", "y")),
    ("d-M-yyyy", r"^(\d{1,2})-(\d{1,2})-(\d{4})\z", ("d", "m", "y")),
    ("yyyy/M/d", r"^(\d{4})/(\d{1,2})/(\d{1,2})\z", ("y", "m", "d")),
)

ISO_DATE_PATTERN = ORDER_DATE_PATTERNS[:1]


def _one_pattern(c: Column, regex: str, order: tuple[str, str, str]) -> Column:
    iso = "-".join(f"${order.index(part) + 1}" for part in ("y", "m", "d"))
    return F.when(c.rlike(regex), F.regexp_replace(c, regex, iso).try_cast("date"))


def parse_date_patterns(col: Column | str, patterns=ORDER_DATE_PATTERNS) -> Column:
    """The first pattern that matches the whole text and gives a real day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_one_pattern(c, regex, order) for _, regex, order in patterns])


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-M-d`` only: four-digit year, one- or two-digit month and day."""
    return parse_date_patterns(col, ISO_DATE_PATTERN)
