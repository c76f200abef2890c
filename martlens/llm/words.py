"""Words of a text as Spark SQL expressions: letters and digits, A-Z in lower case, no other folding."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything between two words.  Splitting takes time in proportion to the text, unlike extracting all matches.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Only A-Z change; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """All words in order; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), GAP), "")


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")).cast("long")


def marked_pieces(text: Column, pattern: str | Column) -> Column:
    """The text cut around every match of ``pattern``: the pieces at odd places (from 0) are the matches.

    Start of heading characters (U+0001) come out as U+0002, so lengths stay right; patterns must not match either.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.split(F.regexp_replace(F.translate(text, "\u0001", "\u0002"), pattern, F.lit("\u0001$0\u0001")), "\u0001")
