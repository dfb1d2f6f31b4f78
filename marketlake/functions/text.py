"""String expressions: Unicode-aware stripping, ticker rules, list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.isspace() accepts; stripping uses exactly these.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A ticker: 1 to 10 capital letters, optionally a dot and a 1- or 2-letter class.
TICKER_PATTERN = r"^[A-Z]{1,10}(\.[A-Z]{1,2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Remove Unicode whitespace at both ends (Python ``str.strip()``)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def blank_to_null(c) -> Column:
    """Null for null or empty text, the text otherwise."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def normalize_ticker(c) -> Column:
    """Strip Unicode whitespace, upper-case; blank or null gives null."""
    return blank_to_null(F.upper(ustrip(c)))


def is_valid_ticker(c) -> Column:
    """True when the (already normalized) value matches the ticker pattern; null is false."""
    c = _col(c)
    return F.coalesce(c.rlike(TICKER_PATTERN), F.lit(False))


def split_tickers(c) -> Column:
    """A comma list of tickers as an array of normalized, non-blank entries."""
    parts = F.split(_col(c), ",")
    normalized = F.transform(parts, lambda x: F.upper(ustrip(x)))
    return F.filter(normalized, lambda x: x != F.lit(""))


def chars_prefix(c, n: int) -> Column:
    """The first ``n`` code points of a string."""
    return F.substring(_col(c), 1, n)
