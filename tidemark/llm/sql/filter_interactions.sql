WITH RECURSIVE documents_ AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
),
labels_ AS (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id),
failing AS (
    SELECT part,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS fails,
           coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
    FROM documents_ LEFT JOIN labels_ USING (doc_id)
),
kinds AS (SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM failing GROUP BY ALL),
orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || f FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS u(f) WHERE NOT contains(filter_order, f)
),
steps AS (
    SELECT filter_order, step, filter_order[step:step] AS f, filter_order[1:step - 1] AS before
    FROM orders, range(1, 6) AS r(step) WHERE length(filter_order) = 5
),
counted AS (
    SELECT part, filter_order, step, f,
           sum(n) FILTER (NOT earlier AND NOT hit) AS kept,
           sum(n) FILTER (NOT earlier AND hit) AS removed,
           sum(n) FILTER (earlier AND hit) AS redundant,
           sum(n) FILTER (fails = f) AS unique_fails,
           sum(good) FILTER (NOT earlier AND hit) AS good_lost,
           sum(toxic) FILTER (NOT earlier AND hit) AS toxic_lost
    FROM (SELECT *, contains(fails, f) AS hit, before <> '' AND regexp_matches(fails, '[' || before || '0]') AS earlier FROM kinds, steps)
    GROUP BY part, filter_order, step, f
)
SELECT part, filter_order, step, coalesce(kept, 0) AS kept, coalesce(removed, 0) AS removed, coalesce(redundant, 0) AS redundant,
       coalesce(unique_fails, 0) AS unique_fails, coalesce(good_lost, 0) AS good_lost, coalesce(toxic_lost, 0) AS toxic_lost,
       sum(coalesce(removed, 0)) OVER (PARTITION BY part, f) AS shapley
FROM counted
