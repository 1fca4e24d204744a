WITH q AS (
  SELECT project, year(txn_date) - CASE WHEN month(txn_date) >= 7 THEN 0 ELSE 1 END AS fy, ((month(txn_date) - 7 + 12) % 12) // 3 + 1 AS fq, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
), o AS (
  SELECT *, fy * 4 + fq - 1 AS idx,
         row_number() OVER (PARTITION BY project ORDER BY fy, fq) - 1 AS ordinal,
         row_number() OVER (PARTITION BY project ORDER BY fy DESC, fq DESC) AS d
  FROM q
), st AS (
  SELECT project, count(*) AS n,
         max(CASE WHEN d = 1 THEN amount END)::DOUBLE AS a,
         max(CASE WHEN d = 2 THEN amount END)::DOUBLE AS p,
         avg(CASE WHEN d <= 4 THEN amount::DOUBLE END) AS s,
         avg(CASE WHEN d <= 3 THEN amount::DOUBLE END) AS r,
         sum(CASE WHEN d <= 4 THEN amount::DOUBLE END) AS last4,
         stddev_samp(amount::DOUBLE) AS sd,
         sum(amount::DOUBLE) AS history_total, avg(amount::DOUBLE) AS history_mean,
         max(idx) AS last_idx
  FROM o GROUP BY ALL
), f AS (
  SELECT *, greatest(0.2 * r, 100) AS floor,
         n >= 2 AND CASE WHEN p = 0 THEN a < 0 ELSE (a - p) / p < 0 END AS falling,
         CASE WHEN a = 0 THEN s > 0 ELSE (s - a) / a > 0.006 END AS jump,
         1.96 * sd AS ci
  FROM st
), steps AS (
  SELECT f.*, h.step, CASE WHEN h.step = 1 AND falling AND jump THEN 1.006 * s ELSE s END AS x
  FROM f, range(1, 5) h(step)
), g AS (
  SELECT *, greatest(floor, CASE WHEN x < 0.5 * r THEN CASE WHEN r = 0 THEN floor ELSE r * (1 - ((r - x) / r) * (1 - 0.5 * ((r - x) / r))) END ELSE x END) AS amount FROM steps
), totals AS (
  SELECT project, sum(amount) AS t FROM g GROUP BY project
), applied AS (
  SELECT project, scenario_id, cut_type, cut_value::DOUBLE AS cut_value, threshold_pct::DOUBLE AS threshold_pct, t,
         CASE WHEN cut_type = 'percentage' THEN t * cut_value::DOUBLE / 100 ELSE least(cut_value::DOUBLE, 0.9 * t) END AS cut
  FROM totals, cut_scenarios
)
SELECT project, CAST(scenario_id AS INTEGER) AS scenario_id, t AS forecast_total, cut, t - cut AS remaining,
       CASE WHEN t > 0 THEN cut / t * 100 ELSE 0.0 END AS cut_pct, cut / 4 AS per_period,
       CASE WHEN (CASE WHEN cut_type = 'percentage' THEN cut_value
                       ELSE CASE WHEN t > 0 THEN cut / t * 100 ELSE 0.0 END END) > threshold_pct
            THEN 'HIGH' ELSE 'LOW' END AS risk
FROM applied
