SELECT project, entry_id, expense, budget_line, amount, txn_date,
       count(*) OVER (PARTITION BY project) AS project_count
FROM ledger_entries WHERE amount <= 0
