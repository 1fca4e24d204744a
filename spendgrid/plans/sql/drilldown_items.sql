WITH v AS (
  SELECT DISTINCT 'project' AS kind, project AS name, 0 AS k FROM ledger_entries WHERE project IS NOT NULL
  UNION
  SELECT DISTINCT 'budget_line', budget_line, 1 FROM ledger_entries WHERE budget_line IS NOT NULL
)
SELECT kind, name, CAST(row_number() OVER (ORDER BY k, name COLLATE C) AS INTEGER) AS position FROM v
