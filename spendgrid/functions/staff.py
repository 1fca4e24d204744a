"""Staff-cost rules on the budget line.

Both rules look at the budget line only, lower-cased, for plain substrings.
Reporting uses three ordered categories (the first one that matches wins);
forecasting uses a wider list that also covers payroll lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting categories, in the order they are tested, with their keywords.
STAFF_CATEGORIES: list[tuple[str, list[str]]] = [
    ("Professional Services", [
        "professional services", "consulting services", "external consultants",
        "professional fees", "consultant fees",
    ]),
    ("Contractors", [
        "contractors", "contract labor", "external contractors", "contract services",
    ]),
    ("Consultants", [
        "consultants", "management consultants", "technical consultants", "business consultants",
    ]),
]

# Extra keywords that make a budget line staff-related for forecasting.
PAYROLL_KEYWORDS = ["salary", "wages", "staff", "personnel", "employee"]

STAFF_RELATED_KEYWORDS = [kw for _, kws in STAFF_CATEGORIES for kw in kws] + PAYROLL_KEYWORDS

OTHER = "Other"


def _contains_any(text: Column, keywords: list[str]) -> Column:
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | text.contains(kw)
    return cond


def staff_category(budget_line) -> Column:
    """Reporting category of a budget line; ``Other`` when none matches or it is null."""
    line = F.lower(F.col(budget_line) if isinstance(budget_line, str) else budget_line)
    expr = None
    for name, kws in STAFF_CATEGORIES:
        cond = _contains_any(line, kws)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.coalesce(expr.otherwise(F.lit(OTHER)), F.lit(OTHER))


def is_staff_related(budget_line) -> Column:
    """True when the line matches the forecasting keyword list; null lines are false."""
    line = F.lower(F.col(budget_line) if isinstance(budget_line, str) else budget_line)
    return F.coalesce(_contains_any(line, STAFF_RELATED_KEYWORDS), F.lit(False))
