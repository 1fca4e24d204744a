WITH k AS (
  SELECT *, coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey FROM ledger_entries
), m AS (
  SELECT vkey AS vendor, coalesce(sum(amount), 0) AS total_amount, avg(amount::DOUBLE) AS avg_amount,
         count(amount) AS transactions, count(DISTINCT project) AS projects,
         count(DISTINCT budget_line) AS budget_lines, min(txn_date) AS first_date, max(txn_date) AS last_date
  FROM k WHERE vkey <> '' GROUP BY vkey
), q AS (
  SELECT DISTINCT vkey FROM k WHERE vkey <> '' AND regexp_matches(vkey, 'systems|cloud', 'i')
), f AS (
  SELECT * FROM m WHERE vendor IN (SELECT vkey FROM q) AND total_amount BETWEEN 1000 AND 100000000
)
SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, vendor COLLATE C) AS INTEGER) AS rank FROM f
