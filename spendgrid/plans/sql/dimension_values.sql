WITH v AS (
  SELECT DISTINCT 'project' AS dimension, project AS value FROM ledger_entries WHERE project IS NOT NULL
  UNION
  SELECT DISTINCT 'budget_line', budget_line FROM ledger_entries WHERE budget_line IS NOT NULL
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE C) AS INTEGER) AS position
FROM v
