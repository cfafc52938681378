WITH pages_seen AS (
    SELECT DISTINCT member_id, event_time, event_id,
           regexp_replace(regexp_extract(url, '://[^/?#]+([^?#]*)', 1), '[0-9]+', ':n', 'g') AS path
    FROM activity_log
    WHERE member_id IS NOT NULL AND event_time IS NOT NULL
      AND regexp_matches(url, '^[A-Za-z]+://[^/?#]')
),
steps AS (
    SELECT coalesce(nullif(path, ''), '/') AS from_route,
           CASE WHEN lead(event_time) OVER timeline <= event_time + INTERVAL 30 MINUTE
                THEN lead(from_route) OVER timeline END AS to_route
    FROM pages_seen
    WINDOW timeline AS (PARTITION BY member_id ORDER BY event_time, event_id)
)
SELECT from_route, to_route,
       count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_route) AS share
FROM steps
GROUP BY from_route, to_route
