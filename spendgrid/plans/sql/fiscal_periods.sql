WITH f AS (
  SELECT entry_id, txn_date,
         CAST(year(txn_date) - CASE WHEN month(txn_date) >= 7 THEN 0 ELSE 1 END AS INTEGER) AS fiscal_year,
         CAST(((month(txn_date) - 7 + 12) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter
  FROM ledger_entries
)
SELECT entry_id, txn_date, fiscal_year, fiscal_quarter,
       'FY' || fiscal_year || '-Q' || fiscal_quarter AS quarter_label, 'FY' || fiscal_year AS year_label
FROM f
