"""Column expressions shared by the operators; all run inside the JVM."""

from shoplens.functions.dates import parse_date_patterns, parse_iso_date, ORDER_DATE_PATTERNS
from shoplens.functions.numbers import parse_decimal
from shoplens.functions.rounding import (
    half_up_ratio,
    money,
    money_cents,
    money_sum,
    round_revenue,
)
from shoplens.functions.text import strip_unicode, title_case
from shoplens.functions.tokens import MISSING_TOKENS, null_if_missing

__all__ = [
    "MISSING_TOKENS",
    "ORDER_DATE_PATTERNS",
    "half_up_ratio",
    "money",
    "money_cents",
    "money_sum",
    "null_if_missing",
    "parse_date_patterns",
    "parse_decimal",
    "parse_iso_date",
    "round_revenue",
    "strip_unicode",
    "title_case",
]
