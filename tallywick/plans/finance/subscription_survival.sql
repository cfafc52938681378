WITH lifetimes AS (
    SELECT category,
           least(ends_on, DATE '2025-12-31') - starts_on AS last_day,
           ends_on <= DATE '2025-12-31' AS has_ended
    FROM subscriptions
    LEFT JOIN products USING (product_id)
),
days AS (
    SELECT category, day,
           count(*) AS at_risk,
           count(*) FILTER (has_ended AND day = last_day) AS ended
    FROM (SELECT *, unnest(generate_series(1, last_day)) AS day FROM lifetimes)
    GROUP BY ALL
),
curve AS (
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY day) AS survival
    FROM days
)
SELECT category, CAST((day - 1) // 30 AS INT) AS period_no,
       arg_min(at_risk, day) AS at_risk,
       CAST(sum(ended) AS BIGINT) AS ended,
       arg_max(survival, day) AS survival
FROM curve
GROUP BY ALL
