SELECT CASE WHEN event_time IS NULL OR event_type IS NULL THEN 'quarantine'
            ELSE 'accepted' END AS destination,
       CAST(received_at AS DATE) AS received_date,
       count(*) AS row_count,
       count(DISTINCT event_id) AS event_count,
       coalesce(sum(amount), 0) AS amount,
       CAST(sum(length(concat(url, props))) AS BIGINT) AS text_chars
FROM activity_log
GROUP BY ALL
