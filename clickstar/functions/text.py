"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the ASCII controls tab, line feed, vertical tab, form feed and
# carriage return, next line (U+0085), and the separator categories Zs, Zl and Zp
# (space, no-break space, the en/em spaces, line and paragraph separators, ...).
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# A run of Unicode decimal digits (any script), the shape of an account id.
DIGIT_RUN = r"\p{Nd}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for '' or a value made only of Unicode white space; NULL for NULL."""
    return _col(c).rlike(f"^{WHITE_SPACE}*\\z")


def blank_to_null(c: Column | str) -> Column:
    """NULL for empty or white-space-only text; every other value exactly as it is."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def extract_user_id(c: Column | str) -> Column:
    """The first maximal run of Unicode decimal digits, as text; NULL when there is none.

    Never cast to a number: leading zeros and very long ids stay whole.
    """
    return F.regexp_substr(_col(c), F.lit(DIGIT_RUN))
