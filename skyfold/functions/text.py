"""Tokenising expressions for text lines.

Two tokenisers give different answers and both are kept: ``raw_tokens`` splits at single
spaces and keeps everything else, ``normalized_tokens`` lower-cases and splits at runs of
characters that are not ASCII letters, digits or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate normalised words: anything but ASCII letters, digits and '_'.
NON_WORD_PATTERN = r"[^A-Za-z0-9_]+"


def has_raw_tokens(value: Column) -> Column:
    """False for a value made only of spaces (at least one); such a line has no tokens."""
    return (value == "") | (F.rtrim(value) != "")


def raw_tokens(value: Column) -> Column:
    """Tokens split at every single space after trailing spaces are removed.

    Leading or repeated spaces give empty tokens, an empty value gives one empty token;
    tabs and all other characters are token characters.
    """
    return F.split(F.rtrim(value), " ", -1)


def normalized_tokens(value: Column) -> Column:
    """Lower-cased tokens between runs of non-word characters, empty tokens dropped."""
    return F.filter(F.split(F.lower(value), NON_WORD_PATTERN, -1), lambda t: t != "")
