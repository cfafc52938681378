SELECT CAST(event_time AS DATE) AS event_date,
       count(DISTINCT member_id) AS member_count,
       count(DISTINCT account_id) AS account_count,
       count(DISTINCT member_id) FILTER (event_type = 'purchase') AS buyer_count,
       count(DISTINCT (member_id, product_id))
           FILTER (member_id IS NOT NULL AND product_id IS NOT NULL) AS member_product_count,
       sum(DISTINCT amount) AS distinct_amount_sum
FROM activity_log
GROUP BY event_date
