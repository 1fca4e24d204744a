SELECT project, strftime(txn_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS amount, count(*) AS entries,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY 1, 2
