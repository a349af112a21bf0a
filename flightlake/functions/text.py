"""Text rules applied column-wise, all as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII controls
# TAB..CR, the four information separators, space, NEL, no-break space, Ogham
# space mark, the U+2000..U+200A spaces, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Values a CSV reader in its default configuration reads as missing
# (matched exactly, after nothing else is done to the field).
READ_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The shorter missing-value list used by the raw-extract profiles
# (matched exactly).
PROFILE_MISSING_TOKENS = (
    "", "N/A", "NA", "NaN", "nan", "NULL", "null", "None", "n/a", "#N/A",
    "#NA", "<NA>",
)

# Texts that mean "unknown" after trimming and lower-casing; any of them, or
# a null, becomes the UNKNOWN sentinel.
UNKNOWN_TOKENS = (
    "", "[n/a]", "[na]", "[nan]", "[none]", "[null]", "n/a", "na", "nan",
    "null", "unk", "unk.", "unknow", "unknown", "unknowns", "unkown", "unown",
)

UNKNOWN = "UNKNOWN"


def strip_text(col: Column | str) -> Column:
    """Remove surrounding Unicode white space (not just ASCII spaces)."""
    return F.trim(_col(col), F.lit(UNICODE_WHITESPACE))


def null_missing(col: Column | str, tokens: Iterable[str] = READ_MISSING_TOKENS) -> Column:
    """Null when the value is null or exactly one of ``tokens``."""
    c = _col(col)
    return F.when(~c.isin(list(tokens)), c)


def is_missing(col: Column | str, tokens: Iterable[str] = PROFILE_MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of ``tokens``; never null."""
    c = _col(col)
    return c.isNull() | c.isin(list(tokens))


def normalize_unknown(col: Column | str, tokens: Iterable[str] = UNKNOWN_TOKENS, stripped: bool = False) -> Column:
    """Trim unless ``stripped``; null or an unknown token (any case) becomes ``UNKNOWN``.

    Other text keeps its case.
    """
    t = _col(col) if stripped else strip_text(col)
    return F.when(t.isNull() | F.lower(t).isin(list(tokens)), F.lit(UNKNOWN)).otherwise(t)


def truncate_text(col: Column | str, n: int) -> Column:
    """Cut to the first ``n`` characters (code points)."""
    return F.substring(_col(col), 1, n)


def strip_qualifier(col: Column | str) -> Column:
    """Trimmed text before the first ``(``: ``Fatal(2)`` becomes ``Fatal``."""
    return strip_text(F.substring_index(strip_text(col), "(", 1))


def parse_flag(col: Column | str, truthy: Iterable[str] = ("yes", "y", "true", "1")) -> Column:
    """True when the lower-cased, untrimmed text is truthy; null is false."""
    return F.coalesce(F.lower(_col(col)).isin(list(truthy)), F.lit(False))


def concat_label(*parts: Column | str | None, sep: str = "") -> Column:
    """Join the parts; a null part counts as empty (``concat`` would give null).

    String arguments are column names: pass literal separators with ``F.lit``.
    """
    return F.concat_ws("", *[F.coalesce(_col(p), F.lit("")) for p in parts if p is not None])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
