"""Text expressions: Unicode trimming, geographic codes, first-separator splits."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: the Unicode White_Space set
# (tab to CR, space, NEL, no-break space, ogham space, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space, ideographic space) plus the information separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# JSON's own white space: what a JSON parser skips around a value.
JSON_WHITESPACE = " \t\r\n"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (null stays null)."""
    return F.btrim(col, F.lit(WHITESPACE))


def strip_json_ws(col: Column) -> Column:
    """Remove leading and trailing space, tab, CR and LF."""
    return F.btrim(col, F.lit(JSON_WHITESPACE))


def is_blank(col: Column) -> Column:
    """True when the text holds only Unicode white space (or nothing)."""
    return strip_ws(col) == F.lit("")


def normalize_code(col: Column) -> Column:
    """A geographic code as trimmed text; null becomes the empty string."""
    return F.coalesce(strip_ws(col.cast("string")), F.lit(""))


def code_without_leading_zeros(col: Column) -> Column:
    """``030104`` becomes ``30104``; a code that is not all digits is unchanged."""
    code = normalize_code(col)
    return F.when(code.rlike("^[0-9]+$"), F.regexp_replace(code, "^0+(?=[0-9])", "")).otherwise(code)


def split_first(col: Column, sep: str) -> tuple[Column, Column]:
    """Split text at the first ``sep`` into (before, after).

    Both are null when the text holds no ``sep``; later separators stay in ``after``.
    """
    parts = F.split(col, re.escape(sep), 2)
    has_sep = F.size(parts) == 2
    return F.when(has_sep, F.get(parts, 0)), F.when(has_sep, F.get(parts, 1))


def is_integer_text(col: Column) -> Column:
    """An optional sign followed by ASCII digits, nothing else."""
    return col.rlike("^[+-]?[0-9]+$")
