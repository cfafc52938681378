SELECT CAST(event_time AS DATE) AS event_date, event_type,
       count(*) AS event_count,
       count(DISTINCT member_id) AS member_count,
       coalesce(sum(amount), 0) AS amount
FROM (SELECT DISTINCT * FROM activity_log WHERE event_time IS NOT NULL)
GROUP BY ALL
