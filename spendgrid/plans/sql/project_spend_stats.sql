WITH t AS (
  SELECT project, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
)
SELECT avg(amount::DOUBLE) AS mean_amount,
       arg_min(project, (amount, project)) AS min_project, arg_min(amount, (amount, project)) AS min_amount,
       arg_min(project, (-amount, project)) AS max_project, arg_min(amount, (-amount, project)) AS max_amount
FROM t HAVING count(*) > 0
