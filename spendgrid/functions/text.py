"""Text keys and pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); ``trim`` only removes spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def vendor_key(c="vendor") -> Column:
    """Vendor name with surrounding white space removed; a null vendor is ``''``.

    Case and inner spacing are kept, so case variants stay separate vendors.
    """
    return F.coalesce(strip_edges(c), F.lit(""))


def regex_ignore_case(pattern: str) -> str:
    """A Java regex matching ``pattern`` anywhere, ignoring case for all Unicode letters."""
    return "(?iu)" + pattern


def matches(c, pattern: str) -> Column:
    """Unanchored, case-insensitive regex match; null text never matches."""
    return F.coalesce(_col(c).rlike(regex_ignore_case(pattern)), F.lit(False))


def contains_ignore_case(c, term: str) -> Column:
    """Plain substring test ignoring case; null text never matches."""
    return F.coalesce(F.lower(_col(c)).contains(term.lower()), F.lit(False))
