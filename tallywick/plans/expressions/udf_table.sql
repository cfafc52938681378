WITH pieces AS (SELECT ticket_id, string_split(body, chr(10)) AS pieces FROM tickets),
lines AS (
    SELECT ticket_id,
           CAST(generate_subscripts(pieces, 1) AS INT) AS line_no,
           regexp_replace(unnest(pieces), '\r$', '') AS line_text
    FROM pieces
)
SELECT *, CAST(length(line_text) AS INT) AS char_count
FROM lines
WHERE line_text <> ''
