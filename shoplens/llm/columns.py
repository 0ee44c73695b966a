"""Keeping a caller's own columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def carries_columns(*used: str, argument: int = 0) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Let an operator take tables with further columns of any name.

    The operator reads the columns ``used`` of its table, the positional
    ``argument``.  All others bear neutral names while it works, so they cannot
    clash with its helper columns, and get their own names back in the result.
    Those named like a column that the operator adds give way to it.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(*args, **options) -> DataFrame:
            table = args[argument]
            others = {f"_carried_{i}": c for i, c in enumerate(table.columns) if c.lower() not in used}
            hidden = table.withColumnsRenamed({c: name for name, c in others.items()})
            result = operator(*args[:argument], hidden, *args[argument + 1 :], **options)
            added = {c.lower() for c in result.columns if c not in others}
            replaced = [name for name, c in others.items() if c.lower() in added]
            return result.drop(*replaced).withColumnsRenamed(others)

        return run

    return decorate
