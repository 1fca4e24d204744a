WITH m AS (
  SELECT date_trunc('month', txn_date) AS month_start, coalesce(sum(amount), 0) AS amount
  FROM ledger_entries WHERE txn_date IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY month_start DESC) AS d FROM m
), s AS (
  SELECT max(CASE WHEN d = 1 THEN amount END)::DOUBLE AS last,
         max(CASE WHEN d = 2 THEN amount END)::DOUBLE AS prev,
         count(*) AS n,
         avg(amount::DOUBLE) AS avg_monthly,
         arg_min(strftime(month_start, '%Y-%m'), (-amount, month_start)) AS peak_month,
         arg_min(amount, (-amount, month_start)) AS peak_amount
  FROM r
), t AS (
  SELECT coalesce(sum(amount), 0) AS total_amount,
         count(DISTINCT project) + max(CASE WHEN project IS NULL THEN 1 ELSE 0 END) AS project_count
  FROM ledger_entries
)
SELECT t.total_amount,
       CASE WHEN s.n < 2 THEN 0.0 WHEN s.prev = 0 THEN NULL ELSE (s.last - s.prev) / s.prev * 100 END AS mom_change_pct,
       s.avg_monthly, s.peak_month, s.peak_amount,
       CAST(coalesce(t.project_count, 0) AS BIGINT) AS project_count,
       CASE WHEN coalesce(t.project_count, 0) = 0 THEN NULL ELSE t.total_amount::DOUBLE / t.project_count END AS per_project
FROM t, s
