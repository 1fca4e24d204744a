-- What each project's months will finally cost once late expenses are loaded.
WITH rows AS (
    SELECT project, date_trunc('month', txn_date)::DATE AS m, amount,
           greatest(date_diff('month', txn_date, loaded_at::TIMESTAMP::DATE), 0) AS delay,
           date_diff('month', txn_date, DATE '2025-06-01') AS age
    FROM (SELECT DISTINCT * FROM ledger_entries)
    WHERE loaded_at::TIMESTAMP < DATE '2025-07-01' AND txn_date < DATE '2025-07-01' AND amount IS NOT NULL AND project IS NOT NULL
),
steps AS (SELECT unnest(range(24)) AS d),
growth AS (
    SELECT d, sum(amount) FILTER (age > d AND delay <= d + 1) AS after, sum(amount) FILTER (age > d AND delay <= d) AS before
    FROM rows, steps GROUP BY d
),
factors AS (SELECT d, CASE WHEN before > 0 THEN after::DOUBLE / before::DOUBLE ELSE 1 END AS f FROM growth),
months AS (SELECT project, m, age, sum(amount) AS loaded FROM rows GROUP BY project, m, age),
ahead AS (SELECT age, coalesce(product(f), 1) AS factor FROM (SELECT DISTINCT age FROM months) LEFT JOIN factors ON d >= age GROUP BY age)
SELECT project, strftime(m, '%Y-%m') AS month, loaded, factor, loaded::DOUBLE * factor AS expected FROM months JOIN ahead USING (age)
