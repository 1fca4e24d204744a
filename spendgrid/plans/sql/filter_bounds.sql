SELECT min(txn_date) AS min_date, max(txn_date) AS max_date, min(amount) AS min_amount, max(amount) AS max_amount
FROM ledger_entries
