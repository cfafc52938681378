SELECT member_id,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'search') AS search_count,
       count(*) FILTER (event_type = 'click') AS click_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(*) FILTER (event_type = 'error') AS error_count,
       count(*) FILTER (
           event_type IS NULL
           OR event_type NOT IN ('view', 'search', 'click', 'cart', 'purchase', 'error')
       ) AS other_count
FROM activity_log
GROUP BY member_id
