WITH m AS (
  SELECT project, date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, lag(amount) OVER (PARTITION BY project ORDER BY ms) AS prev,
            lag(ms) OVER (PARTITION BY project ORDER BY ms) AS pms
  FROM m
), c AS (
  SELECT project, ms, (amount::DOUBLE - prev::DOUBLE) / prev::DOUBLE * 100 AS change_pct
  FROM l WHERE pms IS NOT NULL AND prev <> 0
)
SELECT project, strftime(arg_min(ms, (-abs(change_pct), ms)), '%Y-%m') AS month,
       arg_min(change_pct, (-abs(change_pct), ms)) AS change_pct,
       CASE WHEN arg_min(change_pct, (-abs(change_pct), ms)) > 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM c GROUP BY project
