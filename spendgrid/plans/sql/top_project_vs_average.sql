WITH t AS (
  SELECT project, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
), s AS (
  SELECT arg_min(project, (-amount, project)) AS top_project,
         arg_min(amount, (-amount, project)) AS top_amount,
         avg(amount::DOUBLE) AS mean_amount, count(*) AS n
  FROM t
)
SELECT top_project, top_amount, mean_amount,
       top_amount::DOUBLE - mean_amount AS excess_amount,
       CASE WHEN mean_amount = 0 THEN NULL ELSE (top_amount::DOUBLE - mean_amount) / mean_amount * 100 END AS excess_pct
FROM s WHERE n > 0
