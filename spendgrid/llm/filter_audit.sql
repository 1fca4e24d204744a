-- What each of five text filters removes from each source, in every order of the filters.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
),
measured AS (
    SELECT doc_id, part, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           length(regexp_replace(text, '[^A-Z]', '', 'g')) AS capitals,
           min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
),
failed AS (
    SELECT part, unnest(['A', 'B', 'C', 'D', 'E']) AS filter, doc_id,
           unnest([len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words), 100 * capitals > 2 * length(text),
                   regexp_matches(text, '[#$%&*|]'), doc_id > first_id]) AS fails
    FROM measured
),
documents_failing AS (
    SELECT f.part, f.doc_id, coalesce(string_agg(filter, '' ORDER BY filter) FILTER (fails), '') AS failing,
           coalesce(max(l.quality), 0) = 1 AS good, coalesce(max(l.toxic), 0) = 1 AS toxic
    FROM failed f LEFT JOIN labels l USING (doc_id) GROUP BY f.part, f.doc_id
),
kinds AS (
    SELECT part, failing, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM documents_failing GROUP BY part, failing
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
steps AS (
    SELECT filter_order, step, filter_order[step] AS filter, left(filter_order, step - 1) AS before
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)
),
judged AS (
    SELECT k.*, s.*, contains(failing, filter) AS own, len(list_intersect(string_split(failing, ''), string_split(before, ''))) > 0 AND before <> '' AND failing <> '' AS gone
    FROM kinds k, steps s
),
counted AS (
    SELECT part, filter_order, step, filter, sum(CASE WHEN NOT own AND NOT gone THEN n ELSE 0 END)::BIGINT AS kept,
           sum(CASE WHEN own AND NOT gone THEN n ELSE 0 END)::BIGINT AS removed, sum(CASE WHEN own AND gone THEN n ELSE 0 END)::BIGINT AS redundant,
           sum(CASE WHEN failing = filter THEN n ELSE 0 END)::BIGINT AS unique_fails, sum(CASE WHEN own AND NOT gone THEN good ELSE 0 END)::BIGINT AS good_lost,
           sum(CASE WHEN own AND NOT gone THEN toxic ELSE 0 END)::BIGINT AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, filter
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley
FROM counted
