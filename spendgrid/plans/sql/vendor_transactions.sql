WITH k AS (
  SELECT *, coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey FROM ledger_entries
)
SELECT vkey AS vendor, entry_id, project, budget_line, amount, txn_date,
       row_number() OVER (ORDER BY txn_date DESC NULLS LAST, entry_id) AS position
FROM k WHERE vkey = 'Norvane Cloud Services Ltd'
