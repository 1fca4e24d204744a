SELECT DISTINCT budget_line,
       coalesce(regexp_matches(lower(budget_line),
         'professional services|consulting services|external consultants|professional fees|consultant fees|contractors|contract labor|external contractors|contract services|consultants|management consultants|technical consultants|business consultants|salary|wages|staff|personnel|employee'),
         false) AS is_staff
FROM ledger_entries
