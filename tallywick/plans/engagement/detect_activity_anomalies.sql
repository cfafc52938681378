WITH counts AS (
    SELECT account_id, CAST(event_time AS DATE) AS activity_date, count(DISTINCT event_id) AS events
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT account_id,
           CAST(unnest(generate_series(min(activity_date), (SELECT max(activity_date) FROM counts),
                                       INTERVAL 1 DAY)) AS DATE) AS activity_date
    FROM counts
    GROUP BY account_id
),
series AS (
    SELECT account_id, activity_date, coalesce(events, 0) AS event_count,
           list(CAST(coalesce(events, 0) AS DOUBLE)) OVER (
               PARTITION BY account_id ORDER BY activity_date
               ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier
    FROM calendar
    LEFT JOIN counts USING (account_id, activity_date)
),
baselines AS (
    SELECT *, list_median(earlier) AS baseline FROM series WHERE len(earlier) = 28
),
spreads AS (
    SELECT * EXCLUDE (earlier), list_median([abs(n - baseline) FOR n IN earlier]) AS spread
    FROM baselines
)
SELECT *, (event_count - baseline) / greatest(spread, 1) AS score
FROM spreads
WHERE abs(event_count - baseline) >= 10 AND abs(score) >= 5
