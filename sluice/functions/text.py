"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's (?U) makes \s match every Unicode white space character (tabs, newlines, NBSP, ...),
# where Spark's trim() removes only spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_key(text: Column) -> Column:
    """Strip leading and trailing Unicode white space; an all-space value becomes ''."""
    return F.regexp_replace(text, _EDGE_SPACE, "")
