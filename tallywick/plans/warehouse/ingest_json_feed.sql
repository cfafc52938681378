WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(raw_line) THEN json(raw_line) END AS doc
    FROM meter_feed
    WHERE file_format = 'json' AND raw_line <> ''
),
split AS (
    SELECT *,
           [CASE WHEN json_type(doc, path) = 'VARCHAR' THEN nullif(doc ->> path, '') END
            FOR path IN ['$.reading_id', '$.meter.code', '$.note', '$.measured_at']] AS fields,
           CASE WHEN json_type(doc, '$.quantity') <> 'NULL' THEN '$.quantity'
                ELSE '$.qty' END AS stated
    FROM parsed
),
checked AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(fields[4], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND fields[4] >= '0001'
                THEN TRY_CAST(fields[4] AS TIMESTAMP) END AS measured_at,
           CASE WHEN json_type(doc, stated) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 AND TRY_CAST(doc ->> stated AS DOUBLE) BETWEEN 0 AND 999999999
                THEN CAST(doc ->> stated AS DECIMAL(12,3)) END AS quantity,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'no_key'
                WHEN measured_at IS NULL THEN 'bad_time'
                WHEN quantity IS NULL THEN 'bad_quantity' END AS defect,
           CASE WHEN defect IS NULL
                THEN {reading_id: fields[1], meter: fields[2], note: fields[3],
                      measured_at: measured_at, quantity: quantity} END AS reading
    FROM split
)
SELECT line_id,
       CASE WHEN defect IS NOT NULL THEN defect
            WHEN line_id < max(line_id) OVER (PARTITION BY reading.reading_id) THEN 'superseded'
            ELSE 'loaded' END AS verdict,
       reading.*
FROM checked
