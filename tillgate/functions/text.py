"""Text cleaning as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space as Python's str.strip() sees it: Unicode white space
# plus the ASCII information separators.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Tokens that a CSV drop reader turns into a missing value, after stripping.
NULL_TOKENS = ("", "nan", "none", "NaN", "NULL", "null", "None", "N/A", "n/a", "NA", "<NA>")

# Flag texts (stripped, lower-cased) that mean a verified email.
TRUE_FLAGS = ("true", "1", "yes", "y", "t")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Text with all surrounding white space removed (tabs and newlines too)."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def clean_string(c) -> Column:
    """Stripped text, with missing-value tokens and null turned into null.

    Other spellings, such as ``NONE``, are kept.
    """
    s = strip_text(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.when(~s.isin(*NULL_TOKENS), s)


def verified_email_flag(c) -> Column:
    """True for a flag text meaning yes, or for a value holding an email."""
    s = F.lower(strip_text(_col(c)))
    return F.coalesce(s.isin(*TRUE_FLAGS) | s.contains("@"), F.lit(False))


def full_name(first, last) -> Column:
    """First and last name joined by one space and stripped; never null."""
    return strip_text(F.concat_ws(" ", _col(first), _col(last)))


def is_blank(c) -> Column:
    """Null or only white space."""
    return _col(c).isNull() | (strip_text(_col(c)) == "")


def upper_code(c) -> Column:
    """A code stripped and upper-cased, such as a currency or country."""
    return F.upper(strip_text(_col(c)))


def lower_status(c) -> Column:
    """A status stripped and lower-cased, ready to match a mapping."""
    return F.lower(strip_text(_col(c)))
