WITH counted AS (
  SELECT project, amount, txn_date, start_date, end_date, coalesce(start_date <= end_date, false) AS usable
  FROM ledger_entries WHERE project IS NOT NULL AND amount IS NOT NULL
), days AS (
  SELECT project, CAST(amount AS DOUBLE) / (end_date - start_date + 1) AS cost, 0 AS booked,
         unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM counted WHERE usable
  UNION ALL
  SELECT project, CASE WHEN usable THEN 0 ELSE CAST(amount AS DOUBLE) END, amount, txn_date
  FROM counted WHERE txn_date IS NOT NULL
)
SELECT project, strftime(day, '%Y-%m') AS month, sum(cost) AS cost, CAST(sum(booked) AS DECIMAL(28, 2)) AS booked
FROM days GROUP BY ALL
