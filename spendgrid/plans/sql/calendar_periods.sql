SELECT entry_id, txn_date, strftime(txn_date, '%Y-%m') AS month,
       CAST(quarter(txn_date) AS INTEGER) AS quarter, CAST(year(txn_date) AS INTEGER) AS year
FROM ledger_entries
