"""Text clean-up that keeps spelling variants of a category together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white-space character, tabs and
# no-break spaces included; plain trim() removes only the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Zero-width split point after every non-letter: each piece then starts with
# the character that title case must upper-case.
_AFTER_NON_LETTER = r"(?<=\P{L})"


def strip_unicode(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def title_case(col: Column | str) -> Column:
    """Upper-case a letter that is first or follows a non-letter, lower the rest.

    ``initcap`` alone only starts words at spaces ("In-store"); applying it to
    pieces split after every non-letter gives "In-Store" and "O'Neil".
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, _AFTER_NON_LETTER, -1)
    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, F.initcap), ""))
