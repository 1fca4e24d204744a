WITH p AS (
  SELECT project AS name, coalesce(sum(amount), 0) AS amount FROM ledger_entries
  WHERE project IS NOT NULL GROUP BY project
), l AS (
  SELECT budget_line AS name, coalesce(sum(amount), 0) AS amount FROM ledger_entries
  WHERE budget_line IS NOT NULL GROUP BY budget_line
), used AS (
  SELECT DISTINCT budget_line AS name FROM ledger_entries
  WHERE project IN ('Core Platform Operations') AND budget_line IS NOT NULL
), nodes AS (
  SELECT 'project' AS kind, name, amount, amount::DOUBLE / nullif((SELECT max(amount) FROM p), 0)::DOUBLE AS weight
  FROM p
  UNION ALL
  SELECT 'budget_line', name, amount, amount::DOUBLE / nullif((SELECT max(amount) FROM l), 0)::DOUBLE
  FROM l WHERE name IN (SELECT name FROM used)
)
SELECT kind, name, amount, weight, 30 + 20 * weight AS size FROM nodes
