SELECT ticket_id,
       CASE WHEN a.opened_at IS NULL THEN 'added'
            WHEN b.opened_at IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           CASE WHEN a.account_id IS DISTINCT FROM b.account_id THEN 'account_id' END,
           CASE WHEN a.body IS DISTINCT FROM b.body THEN 'body' END,
           CASE WHEN a.closed_at IS DISTINCT FROM b.closed_at THEN 'closed_at' END,
           CASE WHEN a.custom_fields IS DISTINCT FROM b.custom_fields THEN 'custom_fields' END,
           CASE WHEN a.escalated IS DISTINCT FROM b.escalated THEN 'escalated' END,
           CASE WHEN a.member_id IS DISTINCT FROM b.member_id THEN 'member_id' END,
           CASE WHEN a.opened_at IS DISTINCT FROM b.opened_at THEN 'opened_at' END,
           CASE WHEN a.priority IS DISTINCT FROM b.priority THEN 'priority' END,
           CASE WHEN a.subject IS DISTINCT FROM b.subject THEN 'subject' END,
           CASE WHEN a.tags IS DISTINCT FROM b.tags THEN 'tags' END) END AS changed_columns
FROM tickets a
FULL JOIN tickets_later b USING (ticket_id)
WHERE changed_columns IS DISTINCT FROM ''
