WITH m AS (
  SELECT project, date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT project, count(*) AS months, avg(amount::DOUBLE) AS mean_amount,
       strftime(arg_min(ms, (amount, ms)), '%Y-%m') AS min_month, arg_min(amount, (amount, ms)) AS min_amount,
       strftime(arg_min(ms, (-amount, ms)), '%Y-%m') AS max_month, arg_min(amount, (-amount, ms)) AS max_amount
FROM m GROUP BY project
