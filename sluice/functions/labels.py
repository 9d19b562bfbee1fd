"""Reporting labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_label(flag: Column, yes: str = "Yes", no: str = "No") -> Column:
    """``yes`` when the flag is true; ``no`` for false, NULL or no match."""
    return F.when(flag, F.lit(yes)).otherwise(F.lit(no))


def fold_category(value: Column, members: Sequence[str], label: str) -> Column:
    """NULL and the listed values (exact, case-sensitive) become ``label``."""
    return F.when(value.isNull() | value.isin(*members), F.lit(label)).otherwise(value)


def default_if_null(value: Column, label: str) -> Column:
    """NULL becomes ``label``; an empty string stays."""
    return F.coalesce(value, F.lit(label))
