WITH parsed AS (
    SELECT event_type, CASE WHEN json_valid(props) THEN json(props) END AS doc FROM activity_log
),
typed AS (
    SELECT *,
           CASE WHEN json_type(doc, '$.device.kind') = 'VARCHAR'
                THEN doc ->> '$.device.kind' END AS device_kind,
           CASE WHEN json_type(doc, '$.k') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> '$.k' AS BIGINT) END AS k
    FROM parsed
)
SELECT event_type, device_kind,
       count(*) AS row_count,
       count(*) FILTER (json_type(doc) IS DISTINCT FROM 'OBJECT') AS unreadable_count,
       CAST(coalesce(sum(k), 0) AS BIGINT) AS k_sum,
       count(*) FILTER (list_contains(doc ->> '$.flags[*]', 'beta')) AS beta_count,
       '{"rows":' || row_count || ',"k_sum":' || k_sum || '}' AS summary_json
FROM typed
GROUP BY event_type, device_kind
