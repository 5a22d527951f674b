WITH named AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
used AS (SELECT row, lang, source, unnest(terms) AS term FROM named),
common AS (SELECT lang, term, count(*) AS total FROM used GROUP BY lang, term HAVING count(DISTINCT row) >= 30),
languages AS (SELECT n.lang, count(term) AS v, coalesce(sum(total), 0) AS n FROM (SELECT DISTINCT lang FROM named) n LEFT JOIN common USING (lang) GROUP BY n.lang),
groups AS (SELECT DISTINCT lang, source FROM named),
counts AS (
    SELECT g.lang, g.source, c.term, c.total, count(u.term) AS count
    FROM groups g JOIN common c USING (lang) LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = c.term
    GROUP BY ALL
),
shares AS (
    SELECT c.*, 1 + (1000000000::HUGEINT * (count + 5)) // (sum(count) OVER (PARTITION BY c.lang, source) + 5 * v) AS p,
           1 + (1000000000::HUGEINT * (total + 5)) // (l.n + 5 * v) AS q
    FROM counts c JOIN languages l USING (lang)
),
valued AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE count > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 50
