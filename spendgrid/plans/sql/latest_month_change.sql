WITH m AS (
  SELECT project, date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY ms DESC) AS d FROM m
), g AS (
  SELECT project,
         max(CASE WHEN d = 1 THEN ms END) AS lm, max(CASE WHEN d = 1 THEN amount END) AS last_amount,
         max(CASE WHEN d = 2 THEN ms END) AS pm, max(CASE WHEN d = 2 THEN amount END) AS previous_amount
  FROM r WHERE d <= 2 GROUP BY project
)
SELECT project, strftime(lm, '%Y-%m') AS last_month, last_amount,
       strftime(pm, '%Y-%m') AS previous_month, previous_amount,
       CASE WHEN previous_amount = 0 THEN NULL
            ELSE (last_amount::DOUBLE - previous_amount::DOUBLE) / previous_amount::DOUBLE * 100 END AS change_pct
FROM g
