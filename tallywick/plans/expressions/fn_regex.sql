WITH without_fragment AS (SELECT split_part(url, '#', 1) AS url FROM activity_log),
parts AS (
    SELECT split_part(url, '?', 1) AS address,
           substr(url, length(address) + 2) AS query,
           CASE WHEN regexp_full_match(address, '(?s)[A-Za-z]+://[^/]+(/.*)?')
                THEN regexp_extract(address, '(?s)://([^/]+)(.*)', ['authority', 'path'])
           END AS found
    FROM without_fragment
)
SELECT regexp_replace(lower(found.authority), ':[0-9]+$', '') AS host,
       CASE WHEN found.path = '' THEN '/'
            ELSE regexp_replace(found.path, '[0-9]+', ':n', 'g') END AS route,
       count(*) AS row_count,
       count(*) FILTER (
           list_bool_or([piece LIKE 'ref=_%' FOR piece IN string_split(query, '&')])
       ) AS referred_count
FROM parts
GROUP BY host, route
