WITH y AS (
  SELECT max(year(txn_date)) AS y FROM ledger_entries WHERE txn_date IS NOT NULL AND month(txn_date) = 3
), rows AS (
  SELECT l.* FROM ledger_entries l, y
  WHERE l.txn_date IS NOT NULL AND month(l.txn_date) = 3 AND year(l.txn_date) = y.y
), t AS (
  SELECT coalesce(sum(amount), 0) AS month_total FROM rows
)
SELECT CAST((SELECT y FROM y) AS INTEGER) AS year, 3 AS month, t.month_total, r.project,
       coalesce(sum(r.amount), 0) AS amount,
       CASE WHEN t.month_total = 0 THEN NULL
            ELSE coalesce(sum(r.amount), 0)::DOUBLE / t.month_total::DOUBLE * 100 END AS share_pct
FROM rows r, t WHERE r.project IS NOT NULL
GROUP BY r.project, t.month_total
