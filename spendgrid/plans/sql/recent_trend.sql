WITH m AS (
  SELECT project, date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY ms DESC) AS d FROM m
), g AS (
  SELECT project, CAST(count(*) AS INTEGER) AS months,
         arg_min(ms, ms) AS fm, arg_min(amount, ms) AS first_amount,
         arg_max(ms, ms) AS lm, arg_max(amount, ms) AS last_amount
  FROM r WHERE d <= 6 GROUP BY project
), c AS (
  SELECT *, CASE WHEN first_amount = 0 THEN NULL
                 ELSE (last_amount::DOUBLE - first_amount::DOUBLE) / first_amount::DOUBLE * 100 END AS change_pct
  FROM g WHERE months >= 2
)
SELECT project, months, strftime(fm, '%Y-%m') AS first_month, first_amount,
       strftime(lm, '%Y-%m') AS last_month, last_amount, change_pct,
       CASE WHEN change_pct IS NULL THEN NULL WHEN change_pct > 0 THEN 'increased' ELSE 'decreased' END AS direction
FROM c
