WITH t AS (
  SELECT budget_line, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE budget_line IS NOT NULL GROUP BY budget_line
)
SELECT budget_line, amount,
       amount::DOUBLE / nullif(sum(amount) OVER (), 0)::DOUBLE * 100 AS share_pct,
       CAST(row_number() OVER (ORDER BY amount DESC, budget_line COLLATE C) AS INTEGER) AS rank
FROM t
