SELECT 'project' AS dimension, project AS name, coalesce(sum(amount), 0) AS amount, max(txn_date) AS last_date,
       CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER) AS idle_days
FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
UNION ALL
SELECT 'budget_line', budget_line, coalesce(sum(amount), 0), max(txn_date),
       CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER)
FROM ledger_entries WHERE budget_line IS NOT NULL GROUP BY budget_line
