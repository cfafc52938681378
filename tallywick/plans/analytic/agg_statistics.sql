SELECT event_type,
       count(*) AS row_count,
       var_samp(duration_ms) AS variance_ms,
       stddev_samp(duration_ms) AS stddev_ms,
       quantile_cont(duration_ms, 0.5) AS median_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       CASE WHEN count(DISTINCT amount) > 1
             AND count(DISTINCT duration_ms) FILTER (amount IS NOT NULL) > 1
            THEN corr(duration_ms, amount) END AS amount_correlation
FROM activity_log
WHERE duration_ms IS NOT NULL
GROUP BY event_type
