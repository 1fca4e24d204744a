WITH flag AS (
  SELECT count(*) FILTER (WHERE project = 'Marketing') > 0 AS is_project FROM ledger_entries
), rows AS (
  SELECT l.* FROM ledger_entries l, flag f
  WHERE CASE WHEN f.is_project THEN l.project = 'Marketing' ELSE l.budget_line = 'Marketing' END
)
SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at),
       row_number() OVER (ORDER BY txn_date DESC NULLS LAST, entry_id) AS position
FROM rows
