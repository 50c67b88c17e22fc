-- How far the sources of each language differ in their terms, and the terms that set each apart.
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(text, '') AS text,
           coalesce(lang, '') AS lang, coalesce(source, '') AS source
    FROM documents
),
words AS MATERIALIZED (
    SELECT row_no, lang, source,
           translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM docs
),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
found AS (SELECT lang, source, term, count(*) AS n FROM words JOIN kept USING (lang, term) GROUP BY ALL),
languages AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
-- Every source of a language with every kept term, and the language as a whole.
grid AS (
    SELECT g.lang, g.source, k.term, coalesce(f.n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) g
    JOIN kept k USING (lang)
    LEFT JOIN found f USING (lang, source, term)
),
shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v) AS p
    FROM grid JOIN languages USING (lang)
),
whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * v) AS q
    FROM (SELECT lang, term, sum(n) AS n FROM found GROUP BY ALL) JOIN languages USING (lang)
),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((
               SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p))
               FROM shares x JOIN shares y USING (lang, term)
               WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source
           ), 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
),
terms AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // (p + q) AS value
    FROM shares JOIN whole USING (lang, term)
    WHERE n > 0 AND p > q
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms)
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM ranked
WHERE part = 'pair' OR rank <= 10
