WITH items AS (
  SELECT 'project' AS dimension, project AS name, coalesce(sum(amount), 0) AS amount,
         CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER) AS idle_days
  FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
  UNION ALL
  SELECT 'budget_line', budget_line, coalesce(sum(amount), 0), CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER)
  FROM ledger_entries WHERE budget_line IS NOT NULL GROUP BY budget_line
), scored AS (
  SELECT *, 0.5 * idle_days::DOUBLE / nullif(max(idle_days) OVER (PARTITION BY dimension), 0)::DOUBLE
            + 0.5 * (1 - amount::DOUBLE / nullif(max(amount) OVER (PARTITION BY dimension), 0)::DOUBLE) AS score
  FROM items
), priority AS (
  SELECT dimension, name, amount, idle_days, score,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY score DESC NULLS LAST, name COLLATE C) AS INTEGER) AS rank,
         sum(amount) OVER (PARTITION BY dimension ORDER BY score DESC NULLS LAST, name COLLATE C
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
  FROM scored
), whole_q AS (
  SELECT year(txn_date) - CASE WHEN month(txn_date) >= 7 THEN 0 ELSE 1 END AS fy, ((month(txn_date) - 7 + 12) % 12) // 3 + 1 AS fq, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE txn_date IS NOT NULL GROUP BY ALL
), whole_o AS (
  SELECT *, row_number() OVER (ORDER BY fy DESC, fq DESC) AS d FROM whole_q
), whole_s AS (
  SELECT count(*) AS n, max(CASE WHEN d = 1 THEN amount END)::DOUBLE AS a,
         max(CASE WHEN d = 2 THEN amount END)::DOUBLE AS p,
         avg(CASE WHEN d <= 4 THEN amount::DOUBLE END) AS s, avg(CASE WHEN d <= 3 THEN amount::DOUBLE END) AS r
  FROM whole_o
), whole_f AS (
  SELECT *, greatest(0.2 * r, 100) AS floor,
         n >= 2 AND CASE WHEN p = 0 THEN a < 0 ELSE (a - p) / p < 0 END AS falling,
         CASE WHEN a = 0 THEN s > 0 ELSE (s - a) / a > 0.006 END AS jump
  FROM whole_s
), whole_steps AS (
  SELECT whole_f.*, h.step, CASE WHEN h.step = 1 AND falling AND jump THEN 1.006 * s ELSE s END AS x
  FROM whole_f, range(1, 5) h(step)
), whole_total AS (
  SELECT sum(greatest(floor, CASE WHEN x < 0.5 * r THEN CASE WHEN r = 0 THEN floor ELSE r * (1 - ((r - x) / r) * (1 - 0.5 * ((r - x) / r))) END ELSE x END)) AS t FROM whole_steps
), targets AS (
  SELECT scenario_id, CASE WHEN cut_type = 'percentage' THEN t * cut_value::DOUBLE / 100
                           ELSE least(cut_value::DOUBLE, 0.9 * t) END AS target
  FROM cut_scenarios, whole_total
)
SELECT CAST(t.scenario_id AS INTEGER) AS scenario_id, p.dimension, p.rank, p.name, p.amount, p.idle_days, t.target,
       CASE WHEN t.target = 0 THEN NULL ELSE round(p.amount::DOUBLE / t.target * 100, 1) END AS pct_of_target
FROM priority p, targets t WHERE p.rank <= 5
