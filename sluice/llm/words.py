"""What a word is, shared by the operators: a run of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"


def word_array(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{BLANKS}]+"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def length_without(text: Column, characters: str) -> Column:
    """Code points left after removing every run of a character class."""
    return F.char_length(F.regexp_replace(text, F.lit(f"{characters}+"), F.lit("")))
