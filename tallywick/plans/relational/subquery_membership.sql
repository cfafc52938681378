WITH urgent AS (SELECT account_id FROM tickets WHERE priority = 'urgent')
SELECT member_id,
       EXISTS (SELECT 1 FROM urgent u WHERE u.account_id = m.account_id) AS has_urgent,
       account_id IN (SELECT * FROM urgent) AS in_list,
       account_id NOT IN (SELECT * FROM urgent) AS not_in_list,
       account_id NOT IN (SELECT * FROM urgent WHERE account_id IS NOT NULL) AS not_in_known
FROM members m
