WITH pairs AS (
  SELECT project, budget_line, coalesce(sum(amount), 0) AS amount FROM ledger_entries
  WHERE project IS NOT NULL AND budget_line IS NOT NULL GROUP BY 1, 2
)
SELECT project, budget_line, amount,
       least(1.0, amount::DOUBLE / nullif((SELECT max(amount) FROM pairs), 0)::DOUBLE) AS strength
FROM pairs WHERE project IN ('Core Platform Operations')
