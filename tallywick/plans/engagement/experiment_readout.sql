WITH spending AS (
    SELECT member_id, test_group, count(event_id) AS purchases, coalesce(sum(amount), 0) AS spend
    FROM members
    LEFT JOIN (SELECT DISTINCT * FROM activity_log WHERE event_type = 'purchase') USING (member_id)
    WHERE test_group IS NOT NULL
    GROUP BY ALL
),
arms AS (
    SELECT test_group,
           count(*) AS member_count,
           count(*) FILTER (purchases > 0) AS buyer_count,
           buyer_count / member_count AS conversion,
           avg(spend) AS mean_spend,
           var_samp(spend) AS variance_spend
    FROM spending
    GROUP BY test_group
)
SELECT a.*,
       (a.mean_spend - c.mean_spend)
       / nullif(sqrt(a.variance_spend / a.member_count + c.variance_spend / c.member_count), 0)
           AS t_statistic
FROM arms a
LEFT JOIN arms c ON c.test_group = 'control' AND a.test_group <> 'control'
