WITH keyed AS (
  SELECT * REPLACE (regexp_replace(vendor, '^\s+|\s+$', '', 'g') AS vendor) FROM ledger_entries
), metrics AS (
  SELECT vendor, CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS total_amount, avg(CAST(amount AS DOUBLE)) AS avg_amount,
         count(amount) AS transactions, count(DISTINCT project) AS projects, count(DISTINCT budget_line) AS budget_lines,
         min(txn_date) AS first_date, max(txn_date) AS last_date
  FROM keyed
  WHERE vendor <> '' AND vendor IN (
    SELECT vendor FROM keyed WHERE project IN ('Core Platform Operations', 'Marketing')
                               AND budget_line IN ('Cloud Hosting', 'Professional Services') AND vendor IS NOT NULL)
  GROUP BY vendor
)
SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, vendor) AS INTEGER) AS rank FROM metrics
