WITH entries AS (
  SELECT DISTINCT entry_id, lower(regexp_replace(vendor, '^\s+|\s+$', '', 'g')) AS vendor, amount, txn_date, project, expense
  FROM ledger_entries
  WHERE amount > 0 AND txn_date IS NOT NULL
), gaps AS (
  SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY vendor, amount ORDER BY txn_date, entry_id) AS gap
  FROM entries WHERE vendor <> ''
), chains AS (
  SELECT *, sum(CASE WHEN gap <= 7 THEN 0 ELSE 1 END) OVER (PARTITION BY vendor, amount ORDER BY txn_date, entry_id) AS chain
  FROM gaps
)
SELECT vendor, amount, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS entries,
       count(DISTINCT project) AS projects, count(DISTINCT expense) AS descriptions,
       CAST((count(*) - 1) * amount AS DECIMAL(28, 2)) AS excess
FROM chains
GROUP BY vendor, amount, chain
HAVING count(*) > 1
