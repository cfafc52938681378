WITH elements AS (
    SELECT ticket_id, lower(trim(unnest(tags), ' ')) AS tag, generate_subscripts(tags, 1) AS place
    FROM tickets
),
kept AS (SELECT ticket_id, tag, min(place) AS place FROM elements WHERE tag <> '' GROUP BY ALL)
SELECT ticket_id,
       CAST(count(tag) OVER (PARTITION BY ticket_id ORDER BY place) AS INT) AS tag_no,
       tag,
       CAST(count(tag) OVER (PARTITION BY ticket_id) AS INT) AS tag_count,
       CAST(coalesce(sum(length(tag)) OVER (PARTITION BY ticket_id), 0) AS INT) AS tag_chars
FROM tickets
LEFT JOIN kept USING (ticket_id)
