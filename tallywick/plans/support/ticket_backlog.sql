WITH valid AS (SELECT * FROM tickets WHERE closed_at IS NULL OR closed_at > opened_at),
midnights AS (
    SELECT unnest(generate_series(
               date_trunc('day', min(opened_at)), max(greatest(opened_at, closed_at)),
               INTERVAL 1 DAY
           )) AS instant
    FROM valid
),
moves (priority, instant, opened, closed) AS (
    SELECT priority, opened_at, 1, 0 FROM valid
    UNION ALL
    SELECT priority, closed_at, 0, 1 FROM valid WHERE closed_at IS NOT NULL
    UNION ALL
    SELECT priority, instant, 0, 0 FROM (SELECT DISTINCT priority FROM valid), midnights
),
levels AS (
    SELECT *, sum(opened - closed) OVER (PARTITION BY priority ORDER BY instant) AS now_open
    FROM moves
)
SELECT priority, CAST(instant AS DATE) AS backlog_date,
       CAST(sum(opened) AS BIGINT) AS opened_count,
       CAST(sum(closed) AS BIGINT) AS closed_count,
       CAST(arg_max(now_open, instant) AS BIGINT) AS backlog,
       CAST(max(now_open) AS BIGINT) AS peak_open
FROM levels
GROUP BY ALL
