"""Budget-cut analysis: apply cut scenarios to forecasts and rank items to cut.

A scenario is ``(scenario_id, cut_type, cut_value, threshold_pct)``.  With ``T``
the forecast total of a series:

- ``percentage``: ``cut = T * cut_value / 100``; risk compares ``cut_value`` itself;
- ``fixed``: ``cut = least(cut_value, 0.9 * T)``; risk compares the cut percent;
- ``remaining = T - cut``, ``cut_pct = cut / T * 100`` when ``T > 0`` else 0,
  ``per_period = cut / horizon``; risk is ``HIGH`` strictly above the threshold.

Items to cut are projects and budget lines, scored so that long-idle, small
items lead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgrid.functions import money
from spendgrid.operators.ranking import rank_rows

FIXED_CAP = 0.9


def pair_with_scenarios(df: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every row of ``df`` once per scenario: the result is that product by definition."""
    return df.crossJoin(scenarios)


def cut_amount(total: Column, cut_type: Column, cut_value: Column) -> Column:
    value = cut_value.cast("double")
    return F.when(cut_type == "percentage", total * value / 100).otherwise(
        F.least(value, F.lit(FIXED_CAP) * total))


def apply_scenarios(series: DataFrame, scenarios: DataFrame, by: tuple[str, ...], horizon: int,
                    total_col: str = "forecast_total") -> DataFrame:
    """Per series and scenario: cut, remaining, cut percent, saving per period and risk."""
    t = F.col(total_col)
    paired = pair_with_scenarios(series.select(*by, total_col), scenarios)
    cut = cut_amount(t, F.col("cut_type"), F.col("cut_value"))
    cut_pct = F.when(t > 0, cut / t * 100).otherwise(F.lit(0.0))
    compared = F.when(F.col("cut_type") == "percentage", F.col("cut_value").cast("double")).otherwise(cut_pct)
    return paired.select(
        *by, F.col("scenario_id").cast("int").alias("scenario_id"), t.alias("forecast_total"),
        cut.alias("cut"), (t - cut).alias("remaining"), cut_pct.alias("cut_pct"),
        (cut / F.lit(float(horizon))).alias("per_period"),
        F.when(compared > F.col("threshold_pct").cast("double"), "HIGH").otherwise("LOW").alias("risk"))


def reduced_forecast(timeline: DataFrame, cuts: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Timeline rows per scenario; forecast amounts scaled by ``1 - cut / T`` (no guardrail again)."""
    factor = F.when(F.col("forecast_total") == 0, F.lit(1.0)).otherwise(
        1 - F.col("cut") / F.col("forecast_total"))
    joined = timeline.join(cuts.select(*by, "scenario_id", "forecast_total", "cut"), list(by), "inner")
    return joined.select(
        *by, "scenario_id", "kind", "step", "label",
        F.when(F.col("kind") == "forecast", F.col("amount") * factor).otherwise(F.col("amount")).alias("amount"))


def compare_cuts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each project's forecast total and risk under every scenario in two ledgers; null where one has no forecast."""
    old = before.select("project", "scenario_id", F.col("forecast_total").alias("total_before"), F.col("risk").alias("risk_before"))
    new = after.select("project", "scenario_id", F.col("forecast_total").alias("total_after"), "cut", "remaining", F.col("risk").alias("risk_after"))
    return old.join(new, ["project", "scenario_id"], "full").select(
        "project", "scenario_id", "total_before", "total_after", "cut", "remaining", "risk_before", "risk_after")


def days_since_activity(ledger: DataFrame, as_of) -> DataFrame:
    """Per project and per budget line: all-time spend, last date and idle days before ``as_of``."""
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    pair = F.array(
        F.struct(F.lit("project").alias("dimension"), F.col("project").alias("name")),
        F.struct(F.lit("budget_line").alias("dimension"), F.col("budget_line").alias("name")),
    )
    items = (ledger.select("amount", "txn_date", F.inline(pair))
             .where(F.col("name").isNotNull())
             .groupBy("dimension", "name")
             .agg(money.total("amount").alias("amount"), F.max("txn_date").alias("last_date")))
    return items.withColumn("idle_days", F.datediff(F.lit(as_of).cast("date"), F.col("last_date")).cast("int"))


def cut_priority(ledger: DataFrame, as_of) -> DataFrame:
    """Rank items per dimension by ``0.5 * idle/max_idle + 0.5 * (1 - amount/max_amount)``.

    Highest score first, ties by smaller name, null scores last; with the
    running amount in that order.
    """
    items = days_since_activity(ledger, as_of)
    # One row per dimension (two rows in all), so broadcasting it is always safe.
    maxima = items.groupBy("dimension").agg(F.max("idle_days").alias("_max_idle"),
                                            F.max("amount").alias("_max_amount"))
    scored = items.join(F.broadcast(maxima), "dimension")
    score = (F.lit(0.5) * F.try_divide(F.col("idle_days").cast("double"), F.col("_max_idle").cast("double"))
             + F.lit(0.5) * (1 - F.try_divide(F.col("amount").cast("double"), F.col("_max_amount").cast("double"))))
    scored = scored.withColumn("score", score)
    ranked = rank_rows(scored, [("score", True), ("name", False)], group=["dimension"],
                       rank_col="rank", value="amount", running_col="running_amount")
    return ranked.select("dimension", "name", "amount", "idle_days", "score",
                         F.col("rank").cast("int").alias("rank"), "running_amount")


def scenario_targets(whole_total: Column, scenarios: DataFrame) -> DataFrame:
    """The cut each scenario asks of a total (a scalar column)."""
    return scenarios.select(F.col("scenario_id").cast("int").alias("scenario_id"),
                            cut_amount(whole_total, F.col("cut_type"), F.col("cut_value")).alias("target"))


def cut_candidates(priority: DataFrame, targets: DataFrame, k: int = 5) -> DataFrame:
    """Per scenario and dimension, the first ``k`` items and the share of the target each covers."""
    top = priority.where(F.col("rank") <= k)
    paired = pair_with_scenarios(top, targets)
    pct = F.round(money.ratio(F.col("amount"), F.col("target")) * 100, 1)
    return paired.select("scenario_id", "dimension", "rank", "name", "amount", "idle_days", "target",
                         F.when(F.col("target") == 0, F.lit(None)).otherwise(pct).alias("pct_of_target"))


def cuts_needed(priority: DataFrame, targets: DataFrame, block: int = 1000) -> DataFrame:
    """Per scenario and dimension: items, how many must be cut to reach the target, and whether it is.

    The ranking is summed up in blocks of neighbouring ranks.  A block whose running amounts all lie below a
    target, or all at or above it, is counted as a whole; only the items of the other blocks are compared one
    by one.  Without negative amounts that is one block per scenario and dimension.
    """
    ranks = priority.select("dimension", F.col("rank").cast("long").alias("rank"), F.expr(f"(rank - 1) div {block}").alias("_block"),
                            F.col("running_amount").cast("double").alias("_run"))
    blocks = ranks.groupBy("dimension", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_run").alias("_low"), F.max("_run").alias("_high"))
    paired = pair_with_scenarios(blocks, targets)
    mixed = paired.where((F.col("_low") < F.col("target")) & (F.col("_high") >= F.col("target")))
    inside = ranks.join(mixed.select("scenario_id", "dimension", "_block", "target"), ["dimension", "_block"]).groupBy(
        "scenario_id", "dimension").agg(F.count_if(F.col("_run") < F.col("target")).alias("_inside"))
    counted = paired.groupBy("scenario_id", "dimension").agg(
        F.first("target").alias("target"), F.sum("_n").alias("items"),
        F.sum(F.when(F.col("_high") < F.col("target"), F.col("_n")).otherwise(0)).alias("_whole"))
    below = F.col("_whole") + F.coalesce(F.col("_inside"), F.lit(0))
    needed = counted.join(inside, ["scenario_id", "dimension"], "left").select(
        "scenario_id", "dimension", "target", "items", F.least(below + 1, F.col("items")).alias("needed"))
    at_needed = ranks.select("dimension", F.col("rank").alias("needed"), "_run")
    return needed.join(at_needed, ["dimension", "needed"], "left").select(
        "scenario_id", "dimension", "target", "items", "needed", (F.col("_run") >= F.col("target")).alias("target_met"))
