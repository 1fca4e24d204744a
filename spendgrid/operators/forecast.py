"""Fiscal-period forecasts: a guarded moving average with a confidence band.

For each series (a project, a project and budget line, or the whole ledger) the
ledger is summed per observed fiscal quarter or year.  With ``n`` totals, ``A``
the last and ``P`` the one before:

- ``S`` is the mean of the last ``min(4, n)`` totals, ``R`` of the last ``min(3, n)``;
- the series is *falling* when ``(A - P) / P < 0`` (``A < 0`` when ``P = 0``);
- a *jump* is ``(S - A) / A > 0.006`` (``S > 0`` when ``A = 0``);
- the first prediction is ``G(1.006 * S)`` when falling and jumping, else ``G(S)``;
  later ones are ``G(S)``;
- ``G`` is the guardrail: staff series are lifted to ``0.7 * R`` when below ``R``,
  other series below ``R / 2`` are damped towards ``R``, and everything is at
  least ``max(0.2 * R, 100)``;
- the band half-width is ``z`` times the sample deviation of the totals.

The plan is one ledger scan with map-side partial sums, a shuffle of the small
period totals, one window pass per series, and an ``explode`` for the future
periods.  No join and no Python code run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgrid.functions import money, periods

QUARTER = "quarter"
YEAR = "year"

GROWTH_CAP = 1.006
JUMP_LIMIT = 0.006
Z_95 = 1.96


def period_totals(
    ledger: DataFrame,
    grain: str = QUARTER,
    start_month: int = periods.DEFAULT_FISCAL_START,
    by: tuple[str, ...] = ("project",),
) -> DataFrame:
    """Sum per series and observed fiscal period, with a 0-based ordinal per series.

    Columns: ``by``, ``fiscal_year``, [``fiscal_quarter``], ``period_idx``, ``label``,
    ``amount`` (decimal), ``ordinal``.  Rows without a date, or with a null series
    key, are left out; periods without rows are absent, not zero.
    """
    cond = F.col("txn_date").isNotNull()
    for k in by:
        cond = cond & F.col(k).isNotNull()
    fy = periods.fiscal_year("txn_date", start_month).alias("fiscal_year")
    keys = [fy]
    if grain == QUARTER:
        keys.append(periods.fiscal_quarter("txn_date", start_month).alias("fiscal_quarter"))
    elif grain != YEAR:
        raise ValueError(f"unknown grain {grain!r}")
    totals = ledger.where(cond).groupBy(*by, *keys).agg(money.total("amount").alias("amount"))
    if grain == QUARTER:
        idx = periods.quarter_index("fiscal_year", "fiscal_quarter")
        label = periods.quarter_label("fiscal_year", "fiscal_quarter")
    else:
        idx = F.col("fiscal_year")
        label = periods.year_label("fiscal_year")
    w = Window.partitionBy(*by).orderBy("period_idx")
    return (totals.withColumn("period_idx", idx).withColumn("label", label)
            .withColumn("ordinal", (F.row_number().over(w) - 1).cast("int")))


def moving_average(totals: DataFrame, by: tuple[str, ...], window: int = 4) -> DataFrame:
    """Trailing mean of up to ``window`` observed periods, and the sample deviation of the series."""
    y = F.col("amount").cast("double")
    w = Window.partitionBy(*by).orderBy("period_idx")
    return (totals.withColumn("moving_avg", F.avg(y).over(w.rowsBetween(-(window - 1), 0)))
            .withColumn("series_sd", F.stddev_samp(y).over(Window.partitionBy(*by))))


def guardrail(x: Column, recent: Column, is_staff: Column) -> Column:
    """``G(x)``: the staff floor or non-staff damping, then an absolute minimum."""
    floor = F.greatest(F.lit(0.2) * recent, F.lit(100.0))
    d = F.try_divide(recent - x, recent)
    damped = F.when(recent == 0, floor).otherwise(recent * (1 - d * (1 - 0.5 * d)))
    other = F.when(x < 0.5 * recent, damped).otherwise(x)
    staff = F.when(x < recent, F.greatest(x, 0.7 * recent)).otherwise(x)
    return F.greatest(floor, F.when(is_staff, staff).otherwise(other))


def guard_floor(recent: Column) -> Column:
    return F.greatest(F.lit(0.2) * recent, F.lit(100.0))


def series_stats(totals: DataFrame, by: tuple[str, ...], window: int = 4, recent: int = 3) -> DataFrame:
    """One row per series: count, last and previous total, ``S``, ``R``, deviation, last period."""
    w = Window.partitionBy(*by).orderBy(F.col("period_idx").desc())
    r = totals.withColumn("_d", F.row_number().over(w)).withColumn("_y", F.col("amount").cast("double"))
    return r.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("_d") == 1, F.col("_y"))).alias("A"),
        F.max(F.when(F.col("_d") == 2, F.col("_y"))).alias("P"),
        F.avg(F.when(F.col("_d") <= window, F.col("_y"))).alias("S"),
        F.avg(F.when(F.col("_d") <= recent, F.col("_y"))).alias("R"),
        F.sum(F.when(F.col("_d") <= 4, F.col("_y"))).alias("last4_sum"),
        F.stddev_samp("_y").alias("sd"),
        F.sum("_y").alias("history_total"),
        F.avg("_y").alias("history_mean"),
        F.max("period_idx").alias("last_idx"),
    )


def _falling(n: Column, last: Column, prev: Column) -> Column:
    return (n >= 2) & F.when(prev == 0, last < 0).otherwise((last - prev) / prev < 0)


def _jump(avg: Column, last: Column, limit: float) -> Column:
    return F.when(last == 0, avg > 0).otherwise((avg - last) / last > limit)


def forecast(
    ledger: DataFrame,
    grain: str = QUARTER,
    horizon: int = 4,
    start_month: int = periods.DEFAULT_FISCAL_START,
    by: tuple[str, ...] = ("project",),
    z: float = Z_95,
    staff: Column | bool = False,
    cap_from: str = "average",
    growth_cap: float = GROWTH_CAP,
    jump_limit: float = JUMP_LIMIT,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(timeline, series)`` for every series at once.

    ``timeline`` has the actual periods (``kind='actual'``, ``step`` = ordinal,
    no bounds) followed by ``horizon`` forecast periods (``kind='forecast'``,
    ``step`` 1..horizon).  ``series`` has one row per series with its statistics,
    band half-width ``ci`` and guard ``floor``.

    ``staff`` is a boolean column over the series keys (or a constant) selecting
    the staff guardrail.  ``cap_from='last_actual'`` makes a falling series grow
    from its last actual by at most ``growth_cap`` per step instead.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    if cap_from not in ("average", "last_actual"):
        raise ValueError("cap_from is 'average' or 'last_actual'")
    totals = period_totals(ledger, grain, start_month, by)
    staff_col = staff if isinstance(staff, Column) else F.lit(bool(staff))
    series = (series_stats(totals, by)
              .withColumn("is_staff", staff_col)
              .withColumn("ci", F.lit(z) * F.col("sd"))
              .withColumn("floor", guard_floor(F.col("R")))
              .withColumn("falling", _falling(F.col("n"), F.col("A"), F.col("P")))
              .withColumn("jump", _jump(F.col("S"), F.col("A"), jump_limit)))

    s, r, a = F.col("S"), F.col("R"), F.col("A")
    is_staff = F.col("is_staff")
    flat = guardrail(s, r, is_staff)
    if cap_from == "average":
        first = guardrail(F.when(F.col("falling") & F.col("jump"), s * growth_cap).otherwise(s), r, is_staff)

        def pred(step: Column) -> Column:
            return F.when(step == 1, first).otherwise(flat)
    else:
        def pred(step: Column) -> Column:
            grown = F.aggregate(F.sequence(F.lit(1), step), a,
                                lambda acc, _: guardrail(F.least(s, acc * growth_cap), r, is_staff))
            return F.when(F.col("falling"), grown).otherwise(flat)

    series = series.withColumn("preds", F.transform(F.sequence(F.lit(1), F.lit(horizon)), pred))

    names = _period_names(grain)
    ahead = series.select(*by, "ci", "floor", "last_idx", F.posexplode("preds").alias("pos", "amount"))
    step = (F.col("pos") + 1).cast("int")
    idx = F.col("last_idx") + step
    if grain == QUARTER:
        fy = F.floor(idx / 4).cast("int")
        fq = (idx % 4 + 1).cast("int")
        period_cols = [fy.alias("fiscal_year"), fq.alias("fiscal_quarter"), periods.quarter_label(fy, fq).alias("label")]
    else:
        fy = idx.cast("int")
        period_cols = [fy.alias("fiscal_year"), periods.year_label(fy).alias("label")]
    ci, amount = F.col("ci"), F.col("amount")
    future = ahead.select(
        *by, F.lit("forecast").alias("kind"), step.alias("step"), *period_cols, "amount",
        F.when(ci.isNull(), F.lit(None)).otherwise(F.greatest(amount - ci, F.col("floor"))).alias("lower"),
        (amount + ci).alias("upper"),
    )
    history = totals.select(
        *by, F.lit("actual").alias("kind"), F.col("ordinal").alias("step"),
        *[F.col(c) if c == "label" else F.col(c).cast("int") for c in names],
        F.col("amount").cast("double").alias("amount"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    return history.unionByName(future), series


def _period_names(grain: str) -> list[str]:
    return ["fiscal_year", "fiscal_quarter", "label"] if grain == QUARTER else ["fiscal_year", "label"]


def _array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def forecast_metrics(series: DataFrame, by: tuple[str, ...], horizon: int) -> DataFrame:
    """Per series: history and forecast totals and means, next-period and annual growth, ``ci``."""
    preds = F.col("preds")
    total = _array_sum(preds)
    first4 = _array_sum(F.slice(preds, 1, min(4, horizon)))
    a = F.col("A")
    growth = F.when(a == 0, F.lit(0.0)).otherwise((preds[0] - a) / a * 100)
    annual = (F.when(F.col("n") < 4, F.lit(None))
              .when(F.col("last4_sum") == 0, F.lit(0.0))
              .otherwise((first4 / F.col("last4_sum") - 1) * 100))
    return series.select(*by, "history_total", "history_mean", total.alias("forecast_total"),
                         (total / F.lit(float(horizon))).alias("forecast_mean"),
                         growth.alias("growth_rate"), annual.cast("double").alias("annual_growth"), "ci")
