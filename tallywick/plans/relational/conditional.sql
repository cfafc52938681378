SELECT ticket_id,
       CASE WHEN closed_at IS NULL THEN 'open'
            WHEN closed_at < opened_at THEN 'invalid'
            WHEN closed_at <= opened_at + INTERVAL 24 HOUR THEN 'within_day'
            WHEN closed_at <= opened_at + INTERVAL 168 HOUR THEN 'within_week'
            ELSE 'slow' END AS resolution,
       CASE escalated WHEN true THEN 'escalated' WHEN false THEN 'handled'
            ELSE 'unreviewed' END AS review,
       CASE WHEN subject <> '' THEN subject
            WHEN body <> '' THEN left(body, 40)
            ELSE '(none)' END AS headline,
       nullif(priority, 'normal') AS special_priority
FROM tickets
