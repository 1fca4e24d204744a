WITH firsts AS (
  SELECT arg_min(project, (loaded_at, source_file, row_num))
           FILTER (WHERE contains(lower(project), 'cloud')) AS p,
         arg_min(budget_line, (loaded_at, source_file, row_num))
           FILTER (WHERE contains(lower(budget_line), 'cloud')) AS l
  FROM ledger_entries
), tiered AS (
  SELECT CASE WHEN p IS NOT NULL THEN 1 WHEN l IS NOT NULL THEN 2 ELSE 3 END AS tier, p, l FROM firsts
), chosen AS (
  SELECT e.*, t.tier, t.p, t.l FROM ledger_entries e, tiered t
  WHERE CASE t.tier WHEN 1 THEN e.project = t.p WHEN 2 THEN e.budget_line = t.l
                    ELSE regexp_matches(e.expense, 'cloud', 'i') END
), parts AS (
  SELECT project, budget_line, any_value(tier) AS tier, any_value(p) AS p, any_value(l) AS l,
         coalesce(sum(amount), 0) AS amount
  FROM chosen GROUP BY project, budget_line
), tot AS (
  SELECT *, sum(amount) OVER () AS total FROM parts
)
SELECT CAST(tier AS INTEGER) AS tier,
       CASE tier WHEN 1 THEN p WHEN 2 THEN l ELSE 'cloud' END AS matched,
       project, budget_line, amount, total,
       CASE WHEN tier = 3 OR total = 0 THEN NULL ELSE amount::DOUBLE / total::DOUBLE * 100 END AS share_pct
FROM tot
WHERE CASE tier WHEN 1 THEN budget_line IS NOT NULL WHEN 2 THEN project IS NOT NULL
                ELSE project IS NOT NULL AND budget_line IS NOT NULL END
