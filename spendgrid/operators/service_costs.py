"""Monthly cost of services by the period they cover, beside the month they were booked in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money, periods


def spread_service_costs(ledger: DataFrame) -> DataFrame:
    """Per project and month: its share of every expense's service period, and what was booked in it.

    An amount is spread evenly over the days from ``start_date`` to ``end_date``.  Without a usable period
    (a date missing, or the end before the start) it falls on ``txn_date``.  Rows without project or amount
    don't count.

    Rows of equal project, period and booking month are summed before they are spread, so a long contract
    paid in many rows is unfolded into months once.
    """
    usable = F.col("start_date") <= F.col("end_date")
    sums = (ledger.where(F.col("project").isNotNull() & F.col("amount").isNotNull())
            .groupBy("project", F.when(usable, F.col("start_date")).alias("first_day"),
                     F.when(usable, F.col("end_date")).alias("last_day"),
                     periods.month_start("txn_date").alias("booked_in"))
            .agg(F.sum("amount").alias("amount")))

    months = F.sequence(periods.month_start("first_day"), periods.month_start("last_day"), F.expr("interval 1 month"))
    days = F.datediff(F.least(F.last_day("month"), "last_day"), F.greatest("month", "first_day")) + 1
    all_days = F.datediff("last_day", "first_day") + 1
    spread = (sums.where(F.col("first_day").isNotNull()).withColumn("month", F.explode(months))
              .select("project", "month", (F.col("amount").cast("double") * days / all_days).alias("cost"),
                      F.lit(0).cast(money.TOTAL_TYPE).alias("booked")))
    booked = sums.where(F.col("booked_in").isNotNull()).select(
        "project", F.col("booked_in").alias("month"),
        F.when(F.col("first_day").isNull(), F.col("amount").cast("double")).otherwise(0.0).alias("cost"),
        F.col("amount").alias("booked"))
    return (spread.unionByName(booked).groupBy("project", "month")
            .agg(F.sum("cost").alias("cost"), F.sum("booked").cast(money.TOTAL_TYPE).alias("booked"))
            .withColumn("month", periods.month_label("month")))
