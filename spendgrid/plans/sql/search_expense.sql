SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM ledger_entries WHERE regexp_matches(expense, 'consult(ing|ant)|ref \d+', 'i')
