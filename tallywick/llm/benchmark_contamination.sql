WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT DISTINCT item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
),
ahead AS (
    SELECT doc_id, first,
           list(word) OVER (PARTITION BY doc_id ORDER BY first
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS first
          FROM texts WHERE doc_id IS NOT NULL)
),
passages AS (
    SELECT doc_id, first, first + n - 1 AS last, words[1:n] AS passage
    FROM ahead
    JOIN (SELECT DISTINCT len(passage) AS n FROM windows) ON n <= len(words)
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(generate_series(first, last)) AS place
    FROM passages
    JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words,
       count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
