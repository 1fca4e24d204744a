SELECT project, budget_line, coalesce(sum(amount), 0) AS amount, count(*) AS entries
FROM ledger_entries
WHERE project IS NOT NULL AND budget_line IS NOT NULL
GROUP BY project, budget_line
