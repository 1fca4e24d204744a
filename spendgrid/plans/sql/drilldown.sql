WITH flag AS (
  SELECT count(*) FILTER (WHERE project = 'Marketing') > 0 AS is_project FROM ledger_entries
), rows AS (
  SELECT l.*, f.is_project FROM ledger_entries l, flag f
  WHERE CASE WHEN f.is_project THEN l.project = 'Marketing' ELSE l.budget_line = 'Marketing' END
), parts AS (
  SELECT CASE WHEN is_project THEN budget_line ELSE project END AS part, any_value(is_project) AS is_project,
         coalesce(sum(amount), 0) AS amount
  FROM rows GROUP BY 1
), totals AS (
  SELECT *, sum(amount) OVER () AS item_total FROM parts
)
SELECT CASE WHEN is_project THEN 'project' ELSE 'budget_line' END AS mode, part, amount, item_total,
       CASE WHEN item_total = 0 THEN NULL ELSE amount::DOUBLE / item_total::DOUBLE * 100 END AS share_pct
FROM totals WHERE part IS NOT NULL
