SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM ledger_entries WHERE amount BETWEEN 0 AND 5000.00
