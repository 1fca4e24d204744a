WITH items AS (
  SELECT 'project' AS dimension, project AS name, coalesce(sum(amount), 0) AS amount,
         CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER) AS idle_days
  FROM ledger_entries WHERE project IS NOT NULL GROUP BY project
  UNION ALL
  SELECT 'budget_line', budget_line, coalesce(sum(amount), 0), CAST(DATE '2025-07-01' - max(txn_date) AS INTEGER)
  FROM ledger_entries WHERE budget_line IS NOT NULL GROUP BY budget_line
), scored AS (
  SELECT *, 0.5 * idle_days::DOUBLE / nullif(max(idle_days) OVER (PARTITION BY dimension), 0)::DOUBLE
            + 0.5 * (1 - amount::DOUBLE / nullif(max(amount) OVER (PARTITION BY dimension), 0)::DOUBLE) AS score
  FROM items
), priority AS (
  SELECT dimension, name, amount, idle_days, score,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY score DESC NULLS LAST, name COLLATE C) AS INTEGER) AS rank,
         sum(amount) OVER (PARTITION BY dimension ORDER BY score DESC NULLS LAST, name COLLATE C
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
  FROM scored
)
SELECT * FROM priority
