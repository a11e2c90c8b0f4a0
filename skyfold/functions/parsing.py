"""Column expressions that parse delimited text without raising ANSI errors.

All of them are plain Spark SQL expressions, so they run inside whole-stage code
generation and work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Casting alone would also accept Java suffixes such as
# '1.5d', hexadecimal floats and 'Infinity', which are not numbers in these feeds.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A 64-bit integer as text: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Timestamp layout of ADS-B creation and log times.
ADSB_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss.SSS"


def parse_decimal(text: Column, trim_spaces: bool = True) -> Column:
    """``text`` as a double when it is a decimal number, else null."""
    t = F.trim(text) if trim_spaces else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_decimal_or(text: Column, default: float) -> Column:
    """``text`` as a double, or ``default`` when blank, missing or not a number."""
    return F.coalesce(parse_decimal(text), F.lit(float(default)))


def parse_int64(text: Column) -> Column:
    """``text`` as a bigint when it is a signed decimal integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def split_keep(value: Column, delimiter: str) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty pieces."""
    return F.split(value, _regex_quote(delimiter), -1)


def only_empty_after(parts: Column, n: int) -> Column:
    """True when every piece after the first ``n`` is empty.

    Together with ``size(parts) >= n`` this says that, once trailing empty pieces are
    discarded, exactly ``n`` pieces remain - provided piece ``n`` itself is non-empty.
    """
    return F.array_join(F.slice(parts, n + 1, F.greatest(F.size(parts) - n, F.lit(0))), "") == ""


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def fence(df: DataFrame, computed: list[str]) -> DataFrame:
    """Hold parsed columns behind a generator so filters on them are not rewritten.

    Catalyst pushes a filter below the projections that define its columns by pasting in
    their whole expressions, and a filter evaluates its condition without sharing common
    subexpressions, so a filter on a parsed field would re-run the parse several times
    per row.  Emitting the parsed columns through ``inline`` keeps such filters above the
    parse; filters on the other (pass-through) columns still reach the scan.
    """
    passed = [c for c in df.columns if c not in computed]
    fenced = df.select(*passed, F.inline(F.array(F.struct(*computed))))
    return fenced.select(*df.columns)
