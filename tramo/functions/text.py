"""Tokenising and case mapping of text columns.

A token is a maximal run of characters none of which is white space, where
white space is the Unicode separators (categories Zs, Zl, Zp) plus the
control characters U+0009..U+000D, U+001C..U+001F and U+0085.  These are
exactly the characters Python's ``str.split()`` splits on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One token: a run of characters outside the white-space set above.
TOKEN_PATTERN = r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` in order; empty for blank text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_white_space(text: Column) -> Column:
    """``text`` with every white-space character removed."""
    return F.regexp_replace(text, r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]", "")
