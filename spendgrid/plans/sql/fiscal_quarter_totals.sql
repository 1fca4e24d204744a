WITH q AS (
  SELECT project, year(txn_date) - CASE WHEN month(txn_date) >= 7 THEN 0 ELSE 1 END AS fy, ((month(txn_date) - 7 + 12) % 12) // 3 + 1 AS fq, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL AND txn_date IS NOT NULL GROUP BY ALL
)
SELECT project, CAST(fy AS INTEGER) AS fiscal_year, CAST(fq AS INTEGER) AS fiscal_quarter,
       'FY' || fy || '-Q' || fq AS label, amount,
       CAST(row_number() OVER (PARTITION BY project ORDER BY fy, fq) - 1 AS INTEGER) AS ordinal
FROM q
