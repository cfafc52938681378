WITH entries AS (
    SELECT ticket_id, unnest(custom_fields) AS entry, generate_subscripts(custom_fields, 1) AS place
    FROM tickets
),
winners AS (
    SELECT ticket_id, entry.field_name, entry.field_value
    FROM entries
    WHERE entry.field_name IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY ticket_id, entry.field_name)
)
SELECT *,
       CAST(count(*) OVER ticket AS INT) AS field_count,
       max(field_value) FILTER (field_name = 'area') OVER ticket AS area_value
FROM winners
WINDOW ticket AS (PARTITION BY ticket_id)
