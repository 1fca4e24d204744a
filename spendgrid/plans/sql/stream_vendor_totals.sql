WITH k AS (
  SELECT *, coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey FROM ledger_entries
)
SELECT vkey AS vendor, coalesce(sum(amount), 0) AS total_amount, count(*) AS transactions,
       max(txn_date) AS last_date, timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM k WHERE vkey <> '' GROUP BY vkey
