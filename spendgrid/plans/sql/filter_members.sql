SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM ledger_entries WHERE project IN ('Core Platform Operations', 'Marketing')
