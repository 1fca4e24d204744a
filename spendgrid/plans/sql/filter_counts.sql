SELECT count(*) FILTER (WHERE txn_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
                          AND amount BETWEEN 100 AND 20000
                          AND regexp_matches(expense, 'cloud', 'i')) AS matching,
       count(*) AS total
FROM ledger_entries
