SELECT member_id,
       count(*) AS row_count,
       coalesce(sum(amount), 0) AS amount,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       last(event_type ORDER BY event_time, event_id) AS last_type,
       last_seen < max(last_seen) OVER () - INTERVAL 336 HOUR AS dormant
FROM activity_log
WHERE member_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY member_id
