WITH c AS (
  SELECT *, CASE
    WHEN lower(budget_line) LIKE '%professional services%' OR lower(budget_line) LIKE '%consulting services%'
      OR lower(budget_line) LIKE '%external consultants%' OR lower(budget_line) LIKE '%professional fees%'
      OR lower(budget_line) LIKE '%consultant fees%' THEN 'Professional Services'
    WHEN lower(budget_line) LIKE '%contractors%' OR lower(budget_line) LIKE '%contract labor%'
      OR lower(budget_line) LIKE '%external contractors%' OR lower(budget_line) LIKE '%contract services%'
      THEN 'Contractors'
    WHEN lower(budget_line) LIKE '%consultants%' OR lower(budget_line) LIKE '%management consultants%'
      OR lower(budget_line) LIKE '%technical consultants%' OR lower(budget_line) LIKE '%business consultants%'
      THEN 'Consultants'
    ELSE 'Other' END AS staff_category
  FROM ledger_entries
), s AS (
  SELECT * FROM c WHERE staff_category <> 'Other'
), m AS (
  SELECT date_trunc('month', txn_date) AS ms, coalesce(sum(amount), 0) AS amount
  FROM s WHERE txn_date IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY ms DESC) AS d FROM m
), mm AS (
  SELECT count(*) AS n, max(CASE WHEN d = 1 THEN amount END)::DOUBLE AS last,
         max(CASE WHEN d = 2 THEN amount END)::DOUBLE AS prev, avg(amount::DOUBLE) AS avg_monthly,
         strftime(arg_min(ms, (-amount, ms)), '%Y-%m') AS peak_month, arg_min(amount, (-amount, ms)) AS peak_amount
  FROM r
), t AS (
  SELECT coalesce(sum(amount), 0) AS total_amount, avg(amount::DOUBLE) AS avg_transaction,
         max(amount) AS max_transaction, count(*) AS transactions
  FROM s
)
SELECT t.total_amount, t.avg_transaction, t.max_transaction, t.transactions,
       CASE WHEN t.transactions = 0 THEN NULL WHEN mm.n < 2 THEN 0.0 WHEN mm.prev = 0 THEN NULL
            ELSE (mm.last - mm.prev) / mm.prev * 100 END AS mom_change_pct,
       mm.avg_monthly, mm.peak_month, mm.peak_amount
FROM t, mm
