-- Projects, budget lines and vendors that are written in several ways, and one name for each.
WITH named AS (
    SELECT unnest(['project', 'budget_line', 'vendor']) AS dimension, unnest([project, budget_line, vendor]) AS spelling, amount
    FROM (SELECT DISTINCT * FROM ledger_entries)
),
spellings AS (
    SELECT dimension, spelling, count(*) AS entries, coalesce(sum(amount), 0) AS amount,
           trim(regexp_replace(nfc_normalize(spelling), '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS tidy
    FROM named WHERE spelling IS NOT NULL GROUP BY dimension, spelling
),
meant AS (
    SELECT *, count(*) OVER w AS ways, first_value(tidy) OVER (w ORDER BY entries DESC, spelling) AS name
    FROM spellings WHERE tidy <> '' WINDOW w AS (PARTITION BY dimension, lower(tidy))
)
SELECT dimension, spelling, name, entries, amount FROM meant WHERE ways > 1
