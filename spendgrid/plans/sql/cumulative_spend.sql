WITH d AS (
  SELECT txn_date, coalesce(sum(amount), 0) AS day_amount
  FROM ledger_entries
  WHERE project IN ('Core Platform Operations', 'Marketing') AND txn_date IS NOT NULL
  GROUP BY txn_date
)
SELECT txn_date, day_amount, sum(day_amount) OVER (ORDER BY txn_date ROWS UNBOUNDED PRECEDING) AS running_amount
FROM d
