SELECT event_id, member_id,
       lag(event_type) OVER timeline AS previous_type,
       lead(event_type) OVER timeline AS next_type,
       epoch_us(event_time) - lag(epoch_us(event_time)) OVER timeline AS gap_micros,
       first_value(event_type) OVER timeline AS first_type,
       nth_value(event_type, 3) OVER timeline AS third_type,
       last_value(event_type) OVER timeline AS last_type
FROM (SELECT DISTINCT * FROM activity_log WHERE member_id IS NOT NULL AND event_time IS NOT NULL)
WINDOW timeline AS (
    PARTITION BY member_id ORDER BY event_time, event_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
