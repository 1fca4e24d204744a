WITH k AS (
  SELECT *, coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey FROM ledger_entries
)
SELECT vkey AS vendor, coalesce(sum(amount), 0) AS total_amount, avg(amount::DOUBLE) AS avg_amount,
       count(amount) AS transactions, count(DISTINCT project) AS projects,
       count(DISTINCT budget_line) AS budget_lines, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM k WHERE vkey <> '' GROUP BY vkey
