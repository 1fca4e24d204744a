WITH m AS (
  SELECT project, date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT *, lag(ms) OVER (PARTITION BY project ORDER BY ms) AS pms,
            lag(amount) OVER (PARTITION BY project ORDER BY ms) AS previous_amount
  FROM m
), c AS (
  SELECT *, CASE WHEN previous_amount = 0 THEN NULL
                 ELSE (amount::DOUBLE - previous_amount::DOUBLE) / previous_amount::DOUBLE * 100 END AS change_pct
  FROM l WHERE pms IS NOT NULL
)
SELECT project, strftime(ms, '%Y-%m') AS month, strftime(pms, '%Y-%m') AS previous_month, amount, previous_amount,
       change_pct,
       CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM c
