SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM ledger_entries WHERE txn_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'
