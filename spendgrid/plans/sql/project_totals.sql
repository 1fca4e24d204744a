WITH t AS (
  SELECT project, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
)
SELECT project, amount,
       CAST(row_number() OVER (ORDER BY amount DESC, project) AS INTEGER) AS rank,
       sum(amount) OVER () AS all_projects
FROM t
