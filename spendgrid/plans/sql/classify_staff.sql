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
)
SELECT * REPLACE (timezone('UTC', loaded_at) AS loaded_at) FROM c WHERE staff_category <> 'Other'
