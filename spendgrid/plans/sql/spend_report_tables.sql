WITH m AS (
  SELECT date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE txn_date IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY ms DESC) AS d FROM m
), mm AS (
  SELECT count(*) AS n, max(CASE WHEN d = 1 THEN amount END)::DOUBLE AS last,
         max(CASE WHEN d = 2 THEN amount END)::DOUBLE AS prev
  FROM r
), t AS (
  SELECT coalesce(sum(amount), 0) AS total,
         count(DISTINCT project) + max(CASE WHEN project IS NULL THEN 1 ELSE 0 END) AS projects
  FROM ledger_entries
), summary AS (
  SELECT 'summary' AS section, 1 AS position, 'Total Expenses' AS label, NULL AS detail,
         '$' || format('{:,.2f}', round(total::DOUBLE, 2)) AS value FROM t
  UNION ALL
  SELECT 'summary', 2, 'Projects', NULL, CAST(projects AS VARCHAR) FROM t
  UNION ALL
  SELECT 'summary', 3, 'Avg/Project', NULL,
         CASE WHEN projects = 0 THEN NULL ELSE '$' || format('{:,.2f}', round(total::DOUBLE / projects, 2)) END FROM t
  UNION ALL
  SELECT 'summary', 4, 'Month-over-Month', NULL,
         CASE WHEN n < 2 OR prev = 0 THEN 'N/A'
              ELSE format('{:+.1f}', round((last - prev) / prev * 100, 1)) || '%' END FROM mm
), projects AS (
  SELECT project, coalesce(sum(amount), 0) AS amount FROM ledger_entries WHERE project IS NOT NULL GROUP BY 1
), lines AS (
  SELECT budget_line, coalesce(sum(amount), 0) AS amount FROM ledger_entries WHERE budget_line IS NOT NULL GROUP BY 1
), pairs AS (
  SELECT project, budget_line, coalesce(sum(amount), 0) AS amount FROM ledger_entries
  WHERE project IS NOT NULL AND budget_line IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM summary
UNION ALL
SELECT 'projects', CAST(rn AS INTEGER), project, NULL, '$' || format('{:,.2f}', amount) FROM (
  SELECT *, row_number() OVER (ORDER BY amount DESC, project COLLATE C) AS rn FROM projects) WHERE rn <= 7
UNION ALL
SELECT 'months', CAST(rn AS INTEGER), strftime(ms, '%Y-%m'), NULL, '$' || format('{:,.2f}', amount) FROM (
  SELECT *, row_number() OVER (ORDER BY ms) AS rn FROM (SELECT * FROM m ORDER BY ms DESC LIMIT 6))
UNION ALL
SELECT 'budget_lines', CAST(rn AS INTEGER), budget_line, NULL, '$' || format('{:,.2f}', amount) FROM (
  SELECT *, row_number() OVER (ORDER BY amount DESC, budget_line COLLATE C) AS rn FROM lines) WHERE rn <= 7
UNION ALL
SELECT 'connections', CAST(rn AS INTEGER),
       CASE WHEN length(project) > 15 THEN substring(project, 1, 15) || '...' ELSE project END,
       CASE WHEN length(budget_line) > 15 THEN substring(budget_line, 1, 15) || '...' ELSE budget_line END,
       '$' || format('{:,.2f}', amount) FROM (
  SELECT *, row_number() OVER (ORDER BY amount DESC, project COLLATE C, budget_line COLLATE C) AS rn FROM pairs)
WHERE rn <= 12
