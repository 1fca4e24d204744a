-- Expenses over twenty times the median size of their budget line.
WITH sized AS (
    SELECT *, abs(amount) AS size FROM (SELECT DISTINCT * FROM ledger_entries) WHERE budget_line IS NOT NULL AND amount <> 0
),
usual AS (SELECT budget_line, quantile_disc(size, 0.5) AS usual_size FROM sized GROUP BY budget_line)
SELECT entry_id, source_file, row_num, project, budget_line, vendor, amount, txn_date, usual_size, size::DOUBLE / usual_size::DOUBLE AS times
FROM sized JOIN usual USING (budget_line) WHERE size > 20 * usual_size
