WITH fc AS (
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
  )
  SELECT project, 'actual' AS kind, CAST(ordinal AS INTEGER) AS step, CAST(fy AS INTEGER) AS fiscal_year,
         CAST(fq AS INTEGER) AS fiscal_quarter, 'FY' || fy || '-Q' || fq AS label, amount::DOUBLE AS amount,
         NULL::DOUBLE AS lower, NULL::DOUBLE AS upper
  FROM o
  UNION ALL
  SELECT project, 'forecast', CAST(step AS INTEGER), CAST((last_idx + step) // 4 AS INTEGER),
         CAST((last_idx + step) % 4 + 1 AS INTEGER),
         'FY' || ((last_idx + step) // 4) || '-Q' || ((last_idx + step) % 4 + 1), amount,
         CASE WHEN ci IS NULL THEN NULL ELSE greatest(amount - ci, floor) END, amount + ci
  FROM g
), st AS (
  SELECT project,
         count(*) FILTER (WHERE kind = 'actual') AS n,
         sum(amount) FILTER (WHERE kind = 'actual') AS history_total,
         avg(amount) FILTER (WHERE kind = 'actual') AS history_mean,
         sum(amount) FILTER (WHERE kind = 'forecast') AS forecast_total,
         avg(amount) FILTER (WHERE kind = 'forecast') AS forecast_mean,
         max(amount) FILTER (WHERE kind = 'forecast' AND step = 1) AS p1,
         arg_max(amount, step) FILTER (WHERE kind = 'actual') AS a,
         max(upper - amount) FILTER (WHERE kind = 'forecast') AS ci
  FROM fc GROUP BY project
), last4 AS (
  SELECT project, sum(amount) AS s4 FROM (
    SELECT project, amount, row_number() OVER (PARTITION BY project ORDER BY step DESC) AS d
    FROM fc WHERE kind = 'actual') WHERE d <= 4 GROUP BY project
)
SELECT st.project, history_total, history_mean, forecast_total, forecast_mean,
       CASE WHEN a = 0 THEN 0.0 ELSE (p1 - a) / a * 100 END AS growth_rate,
       CASE WHEN n < 4 THEN NULL WHEN s4 = 0 THEN 0.0 ELSE (forecast_total / s4 - 1) * 100 END AS annual_growth,
       ci
FROM st JOIN last4 USING (project)
