"""Dashboard jobs over the stored ledger: totals, trends, filters, lookups, vendors and staff.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame over the
whole ``ledger_entries`` table.  Where a job needs a user's selection (a date
range, an item, a vendor), it uses the dashboard's example selection, stated as
a module constant; the operators in :mod:`spendgrid.operators` take any value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendgrid.operators import (
    filters, hierarchy, lookups, payments, report, service_costs, staff, summaries, trends, vendors,
)
from spendgrid.functions.staff import is_staff_related
from spendgrid.sources.tables import LEDGER_COLUMNS, read_ledger

# Example selections used by the jobs.
DATE_RANGE = (dt.date(2023, 7, 1), dt.date(2024, 6, 30))
AMOUNT_RANGE = (0, 5000.00)
MEMBER_PROJECTS = ["Core Platform Operations", "Marketing"]
MEMBER_LINES: list[str] = []
EXPENSE_PATTERN = r"consult(ing|ant)|ref \d+"
COMBINED_FILTER = dict(start=dt.date(2024, 1, 1), end=dt.date(2024, 6, 30), lo=100, hi=20000, pattern="cloud")
DRILL_ITEM = "Marketing"
MONTHS_ABOVE_THRESHOLD = 10000
SPEND_MONTH = 3
TERM = "cloud"
EXPANDED = ["Core Platform Operations"]
POOLED_PROJECTS = ["Core Platform Operations", "Marketing"]
VENDOR = "Norvane Cloud Services Ltd"
VENDOR_PATTERN = "systems|cloud"
VENDOR_TOTAL_RANGE = (1000, 100000000)
VENDOR_LINES = ["Cloud Hosting", "Professional Services"]
SAME_PAYMENT_DAYS = 7
STAFF_CATEGORY = "Contractors"
STAFF_DATES = (dt.date(2023, 7, 1), dt.date(2024, 6, 30))
RECENT_MONTHS = 6
TOP_K = 5


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_ledger(spark, tables_dir)


def project_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.project_totals(_ledger(spark, tables_dir))


def project_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.project_line_totals(_ledger(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_totals_report(_ledger(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.kpi_summary(_ledger(spark, tables_dir))


def top_project_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.top_project_vs_average(_ledger(spark, tables_dir))


def project_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.project_spend_stats(_ledger(spark, tables_dir))


def monthly_spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_spend_stats(_ledger(spark, tables_dir))


def months_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.months_above(_ledger(spark, tables_dir), MONTHS_ABOVE_THRESHOLD)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.dimension_values(_ledger(spark, tables_dir))


def drilldown_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.drilldown_items(_ledger(spark, tables_dir))


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.filter_bounds(_ledger(spark, tables_dir))


def budget_line_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.budget_line_shares(_ledger(spark, tables_dir))


def calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.calendar_periods(_ledger(spark, tables_dir))


def fiscal_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.fiscal_periods(_ledger(spark, tables_dir), 7)


def latest_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.latest_month_change(_ledger(spark, tables_dir))


def monthly_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.monthly_variance(_ledger(spark, tables_dir))


def largest_monthly_swing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.largest_monthly_swing(_ledger(spark, tables_dir))


def recent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.recent_trend(_ledger(spark, tables_dir), RECENT_MONTHS)


def cumulative_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cumulative_spend(_ledger(spark, tables_dir), POOLED_PROJECTS)


def month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.month_spend(_ledger(spark, tables_dir), SPEND_MONTH)


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_date_range(_ledger(spark, tables_dir), *DATE_RANGE)


def filter_amount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_amount_range(_ledger(spark, tables_dir), *AMOUNT_RANGE)


def filter_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_members(_ledger(spark, tables_dir), MEMBER_PROJECTS, MEMBER_LINES)


def search_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.search_expense(_ledger(spark, tables_dir), EXPENSE_PATTERN)


def filter_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_ledger(_ledger(spark, tables_dir), **COMBINED_FILTER)


def filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_counts(_ledger(spark, tables_dir), **COMBINED_FILTER)


def non_positive_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.non_positive_entries(_ledger(spark, tables_dir))


def drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.drilldown(_ledger(spark, tables_dir), DRILL_ITEM)


def item_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.item_transactions(_ledger(spark, tables_dir), DRILL_ITEM).select(*LEDGER_COLUMNS, "position")


def term_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.term_lookup(_ledger(spark, tables_dir), TERM)


def network_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.network_nodes(_ledger(spark, tables_dir), EXPANDED)


def network_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.network_edges(_ledger(spark, tables_dir), EXPANDED)


def vendor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_metrics(_ledger(spark, tables_dir))


def vendor_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_search(_ledger(spark, tables_dir), VENDOR_PATTERN, (), (), *VENDOR_TOTAL_RANGE)


def vendor_search_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors that worked on one of the chosen projects under one of the chosen budget lines."""
    return vendors.vendor_search(_ledger(spark, tables_dir), projects=MEMBER_PROJECTS, lines=VENDOR_LINES)


def duplicate_payment_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of one amount to one vendor within a week of each other, with the money at stake."""
    return payments.duplicate_payments(_ledger(spark, tables_dir), SAME_PAYMENT_DAYS)


def spread_service_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost of each project by service period, beside the amounts booked in that month."""
    return service_costs.spread_service_costs(_ledger(spark, tables_dir))


def vendor_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_transactions(_ledger(spark, tables_dir), VENDOR).select(
        "vendor", "entry_id", "project", "budget_line", "amount", "txn_date", "position")


def vendor_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendors.vendor_cumulative(_ledger(spark, tables_dir))


def classify_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.classify_staff(_ledger(spark, tables_dir))


def flag_staff_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _ledger(spark, tables_dir).select("budget_line").distinct()
    return lines.select("budget_line", is_staff_related("budget_line").alias("is_staff"))


def staff_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_transactions(_ledger(spark, tables_dir), category=STAFF_CATEGORY,
                                    start=STAFF_DATES[0], end=STAFF_DATES[1]).select(
        "entry_id", "project", "budget_line", "staff_category", "vendor", "amount", "txn_date", "position")


def staff_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_summary(_ledger(spark, tables_dir))


def staff_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_by_category(_ledger(spark, tables_dir))


def staff_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_by_project(_ledger(spark, tables_dir))


def staff_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_by_vendor(_ledger(spark, tables_dir))


def staff_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_monthly_trend(_ledger(spark, tables_dir))


def staff_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.staff_top(_ledger(spark, tables_dir), TOP_K)


def spend_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.report_tables(_ledger(spark, tables_dir))


def budget_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.budget_tree(_ledger(spark, tables_dir))
