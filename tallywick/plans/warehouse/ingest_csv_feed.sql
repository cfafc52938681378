WITH split AS (
    SELECT line_id,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){5}') AS well_formed,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS fields
    FROM meter_feed
    WHERE file_format = 'csv' AND raw_line NOT IN ('', 'reading_id,meter,note,measured_at,quantity')
),
checked AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(fields[4], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND fields[4] >= '0001'
                THEN TRY_CAST(fields[4] AS TIMESTAMP) END AS measured_at,
           CASE WHEN regexp_full_match(fields[5], '\d{1,9}(\.\d{1,3})?')
                THEN CAST(fields[5] AS DECIMAL(12,3)) END AS quantity,
           CASE WHEN NOT well_formed THEN 'malformed'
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
