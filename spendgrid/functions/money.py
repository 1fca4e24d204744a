"""Money sums, ratios and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c="amount") -> Column:
    """Exact decimal sum of the non-null amounts; 0 when all are null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(TOTAL_TYPE))


def mean(c="amount") -> Column:
    """Mean in double precision (a decimal mean would round to six places)."""
    return F.avg(_col(c).cast("double"))


def ratio(num, den) -> Column:
    """``num / den`` in double precision; null when ``den`` is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num, den) -> Column:
    """``num / den * 100``; null when ``den`` is 0 or null."""
    return ratio(num, den) * F.lit(100.0)


def change_pct(new, old) -> Column:
    """``(new - old) / old * 100``; null when ``old`` is 0 or null."""
    return pct(_col(new) - _col(old), old)


def money_text(c) -> Column:
    """``$1,234.50`` or ``$-1,234.50``, rounded half up to cents."""
    v = _col(c).cast("decimal(38,2)")
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.lit("$"), F.when(v < 0, F.lit("-")).otherwise(F.lit("")),
                 F.format_number(F.abs(v), 2)))


def signed_pct_text(c) -> Column:
    """``+1.2%`` or ``-3.4%``, one decimal rounded half up."""
    v = F.round(_col(c).cast("double"), 1)
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")),
                    F.format_string("%.1f", v), F.lit("%"))


def cut_label(c, width: int = 15) -> Column:
    """Labels longer than ``width`` characters cut to ``width`` plus ``...``."""
    s = _col(c)
    return F.when(F.length(s) > width, F.concat(F.substring(s, 1, width), F.lit("..."))).otherwise(s)
