WITH RECURSIVE q AS (
  SELECT project, year(txn_date) - CASE WHEN month(txn_date) >= 7 THEN 0 ELSE 1 END AS fy, ((month(txn_date) - 7 + 12) % 12) // 3 + 1 AS fq, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
), o AS (
  SELECT *, fy * 4 + fq - 1 AS idx, row_number() OVER (PARTITION BY project ORDER BY fy DESC, fq DESC) AS d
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
), grown(project, step, prev) AS (
  SELECT project, 0, a FROM f
  UNION ALL
  SELECT g.project, g.step + 1,
         (SELECT greatest(floor, CASE WHEN x < 0.5 * r THEN CASE WHEN r = 0 THEN floor ELSE r * (1 - ((r - x) / r) * (1 - 0.5 * ((r - x) / r))) END ELSE x END) FROM (SELECT least(f.s, 1.006 * g.prev) AS x, f.r, f.floor) t)
  FROM grown g JOIN f ON f.project = g.project WHERE g.step < 4
), preds AS (
  SELECT f.*, g.step, CASE WHEN f.falling THEN g.prev ELSE (SELECT greatest(floor, CASE WHEN x < 0.5 * r THEN CASE WHEN r = 0 THEN floor ELSE r * (1 - ((r - x) / r) * (1 - 0.5 * ((r - x) / r))) END ELSE x END) FROM (SELECT f.s AS x, f.r, f.floor) t) END AS amount
  FROM f JOIN grown g ON g.project = f.project WHERE g.step >= 1
)
SELECT project, CAST(step AS INTEGER) AS step, CAST((last_idx + step) // 4 AS INTEGER) AS fiscal_year,
       CAST((last_idx + step) % 4 + 1 AS INTEGER) AS fiscal_quarter,
       'FY' || ((last_idx + step) // 4) || '-Q' || ((last_idx + step) % 4 + 1) AS label, amount,
       CASE WHEN ci IS NULL THEN NULL ELSE greatest(amount - ci, floor) END AS lower, amount + ci AS upper
FROM preds
