WITH k AS (
  SELECT *, coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey FROM ledger_entries
  WHERE txn_date IS NOT NULL
)
SELECT vkey AS vendor,
       row_number() OVER (PARTITION BY vkey ORDER BY txn_date, entry_id) AS seq,
       entry_id, txn_date, amount,
       coalesce(sum(amount) OVER (PARTITION BY vkey ORDER BY txn_date, entry_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_amount
FROM k WHERE vkey <> ''
