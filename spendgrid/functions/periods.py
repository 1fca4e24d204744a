"""Calendar and fiscal periods as column expressions.

A fiscal year starting in month ``s`` is named for the calendar year it starts
in.  Shifting a date back by ``s - 1`` months turns the fiscal calendar into the
plain one, so year and quarter of the shifted date are the fiscal year and
quarter for every start month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FISCAL_START = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def month_label(d) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def fiscal_shifted(d, start_month: int = DEFAULT_FISCAL_START) -> Column:
    if not 1 <= start_month <= 12:
        raise ValueError("start_month must be 1-12")
    return F.add_months(_col(d), 1 - start_month)


def fiscal_year(d, start_month: int = DEFAULT_FISCAL_START) -> Column:
    return F.year(fiscal_shifted(d, start_month))


def fiscal_quarter(d, start_month: int = DEFAULT_FISCAL_START) -> Column:
    return F.quarter(fiscal_shifted(d, start_month))


def quarter_label(fy, fq) -> Column:
    """``FY2024-Q1``."""
    return F.concat(F.lit("FY"), _col(fy).cast("string"), F.lit("-Q"), _col(fq).cast("string"))


def year_label(fy) -> Column:
    """``FY2024``."""
    return F.concat(F.lit("FY"), _col(fy).cast("string"))


def quarter_index(fy, fq) -> Column:
    """Consecutive integer for a fiscal quarter: ``fiscal_year * 4 + quarter - 1``."""
    return _col(fy) * 4 + _col(fq) - 1


def month_index(d) -> Column:
    """Consecutive integer for a calendar month: ``year * 12 + month - 1``."""
    return F.year(_col(d)) * 12 + F.month(_col(d)) - 1
