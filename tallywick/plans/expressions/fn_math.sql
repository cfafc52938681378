WITH durations AS (SELECT CASE WHEN duration_ms > 0 THEN duration_ms END AS ms FROM activity_log)
SELECT CAST(length(bin(ms)) - 1 AS INT) AS size_class,
       CAST(2 ** size_class AS BIGINT) AS lower_ms,
       count(*) AS row_count,
       exp(avg(ln(ms))) AS geometric_mean,
       sqrt(avg(ms ** 2)) AS root_mean_square,
       CAST((count(*) * 100000 // (SELECT count(*) FROM durations) + 5) // 10 * 0.01
            AS DECIMAL(5,2)) AS share_percent
FROM durations
GROUP BY size_class
