SELECT event_id, event_type, duration_ms, url
FROM activity_log
WHERE event_type IN ('view', 'click')
  AND duration_ms BETWEEN 200 AND 5000
  AND regexp_matches(url, '/product/[0-9]')
  AND NOT contains(props, 'beta')
