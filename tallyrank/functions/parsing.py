"""Strict text-to-number parsing as JVM-side column expressions.

All checks are regular expressions and ``try_cast`` so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around an integer line: space, tab, carriage return, line feed.
INTEGER_WHITESPACE = " \t\r\n"
# White space around and between the ids of an adjacency line: space, tab, carriage return.
ADJACENCY_WHITESPACE = " \t\r"

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# Any character other than ASCII digits and separators makes an adjacency line invalid.
# (A character class scan; a repeated group would recurse once per token in Java's engine.)
_NOT_ADJACENCY_CHAR = r"[^0-9 \t\r]"
_ADJACENCY_SPLIT = r"[ \t\r]+"
# A token with at least 19 significant digits: the only kind that can exceed 2**63 - 1.
_LONG_TOKEN = r"(^|[ \t\r])0*[1-9][0-9]{18}"


def trim_chars(column: Column | str, chars: str) -> Column:
    """Remove the characters in ``chars`` from both ends of a string column."""
    return F.btrim(F.col(column) if isinstance(column, str) else column, F.lit(chars))


def parse_int64(column: Column | str) -> Column:
    """Parse a line holding one base-10 integer, or null when it is not one.

    Valid: after trimming space, tab, CR and LF, an optional ``+`` or ``-``
    followed by ASCII digits whose value fits a signed 64-bit integer. Leading
    zeros and ``+`` do not change the value. Blank lines, other digit scripts,
    separators, decimals, exponents and out-of-range values give null.
    """
    trimmed = trim_chars(column, INTEGER_WHITESPACE)
    return F.when(trimmed.rlike(_SIGNED_DIGITS), trimmed.try_cast("bigint"))


def adjacency_tokens(line: Column | str) -> Column:
    """The white-space separated tokens of a trimmed adjacency line (strings)."""
    return F.split(trim_chars(line, ADJACENCY_WHITESPACE), _ADJACENCY_SPLIT)


def adjacency_validity(line: Column | str) -> tuple[Column, Column, Column]:
    """``(is_blank, is_valid, ids)`` for an adjacency line ``src dst1 dst2 ...``.

    A line is blank when nothing is left after trimming. It is valid when every
    token is ASCII digits fitting a signed 64-bit integer. ``ids`` is the array
    of parsed ids (source first); use it for valid lines only.

    All checks are regular expressions over the line, so they stay inside
    generated code. Only a line holding a token of 19 or more significant
    digits can overflow; for those rare lines the tokens are cast and a null
    element (an overflow) sorts first.
    """
    trimmed = trim_chars(line, ADJACENCY_WHITESPACE)
    is_blank = F.coalesce(trimmed == F.lit(""), F.lit(True))
    ids = F.split(trimmed, _ADJACENCY_SPLIT).try_cast("array<bigint>")
    may_overflow = trimmed.rlike(_LONG_TOKEN)
    overflows = may_overflow & F.sort_array(ids).getItem(0).isNull()
    is_valid = ~is_blank & ~trimmed.rlike(_NOT_ADJACENCY_CHAR) & ~F.coalesce(overflows, F.lit(False))
    return is_blank, F.coalesce(is_valid, F.lit(False)), ids
