SELECT ticket_id, account_id, opened_at, subject, body, escalated
FROM tickets
