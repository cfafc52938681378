WITH buyers AS (
    SELECT member_id, sum(amount) AS spend
    FROM (SELECT DISTINCT * FROM activity_log)
    WHERE event_type = 'purchase' AND member_id IS NOT NULL
    GROUP BY member_id
    HAVING spend > 0
)
SELECT member_id, spend,
       row_number() OVER ranking AS spend_rank,
       sum(spend) OVER ranking AS cumulative_spend,
       CAST(cumulative_spend AS DOUBLE) / sum(spend) OVER () AS cumulative_share,
       CASE WHEN cumulative_spend - spend < 0.80 * sum(spend) OVER () THEN 'A'
            WHEN cumulative_spend - spend < 0.95 * sum(spend) OVER () THEN 'B'
            ELSE 'C' END AS tier
FROM buyers
WINDOW ranking AS (ORDER BY spend DESC, member_id)
