SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM (
  SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY entry_id) AS rn FROM ledger_entries
) WHERE rn = 1
