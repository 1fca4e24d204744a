SELECT strftime(txn_date, '%Y-%m') AS month, coalesce(sum(amount), 0) AS amount, count(*) AS entries
FROM ledger_entries WHERE txn_date IS NOT NULL
GROUP BY 1
