"""Review of expenses that may have been paid twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions import money
from spendgrid.functions.text import vendor_key

PAYMENT = ["vendor", "amount"]


def duplicate_payments(ledger: DataFrame, days: int = 7) -> DataFrame:
    """Chains of equal payments: same vendor and amount, each at most ``days`` after the one before.

    Vendors compare without case or surrounding white space.  Copies of a row (equal ``entry_id``) are
    one payment.  Only positive, dated amounts of a named vendor count; chains of one are left out.
    ``excess`` is the money at stake if all but one payment of the chain are mistakes.

    Chains are found on one row per vendor, amount and day, so the window's groups are bounded by the
    calendar even where one vendor holds much of the ledger.
    """
    entries = (ledger.withColumn("vendor", F.lower(vendor_key("vendor")))
               .where((F.col("vendor") != "") & (F.col("amount") > 0) & F.col("txn_date").isNotNull())
               .select("entry_id", *PAYMENT, "txn_date", "project", "expense").distinct())
    parts = entries.groupBy(*PAYMENT, "txn_date", "project", "expense").agg(F.count(F.lit(1)).alias("n"))

    in_order = Window.partitionBy(*PAYMENT).orderBy("txn_date")
    gap = F.datediff("txn_date", F.lag("txn_date").over(in_order))
    starts = F.when(gap.isNull() | (gap > days), F.col("txn_date"))
    chained = (parts.groupBy(*PAYMENT, "txn_date").agg(F.sum("n").alias("day_n"))
               .withColumn("_starts", starts)
               .withColumn("first_date", F.max("_starts").over(in_order)))
    repeated = (chained.withColumn("entries", F.sum("day_n").over(Window.partitionBy(*PAYMENT, "first_date")))
                .where(F.col("entries") > 1).select(*PAYMENT, "txn_date", "first_date", "entries"))
    return (parts.join(repeated, [*PAYMENT, "txn_date"]).groupBy(*PAYMENT, "first_date", "entries")
            .agg(F.max("txn_date").alias("last_date"), F.countDistinct("project").alias("projects"),
                 F.countDistinct("expense").alias("descriptions"))
            .select(*PAYMENT, "first_date", "last_date", "entries", "projects", "descriptions",
                    ((F.col("entries") - 1) * F.col("amount")).cast(money.TOTAL_TYPE).alias("excess")))
