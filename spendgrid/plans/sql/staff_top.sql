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
    ELSE 'Other' END AS staff_category,
         coalesce(regexp_replace(vendor, '^\s+|\s+$', '', 'g'), '') AS vkey
  FROM ledger_entries
), s AS (SELECT * FROM c WHERE staff_category <> 'Other'),
t AS (
  SELECT 'project' AS dimension, project AS name, coalesce(sum(amount), 0) AS amount
  FROM s WHERE project IS NOT NULL GROUP BY project
  UNION ALL
  SELECT 'vendor', vkey, coalesce(sum(amount), 0) FROM s GROUP BY vkey
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY amount DESC, name COLLATE C) AS INTEGER) AS rank
  FROM t
)
SELECT dimension, rank, name, amount FROM r WHERE rank <= 5
