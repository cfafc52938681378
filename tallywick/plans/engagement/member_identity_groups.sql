WITH RECURSIVE contacts AS (
    SELECT member_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM members
    WHERE contains(email, '@')
    UNION ALL
    SELECT member_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM members
    WHERE length(digits) >= 7
),
links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other
    FROM contacts a JOIN contacts b USING (contact)
),
reachable (origin, member_id) AS (
    SELECT member_id, member_id FROM members
    WHERE member_id NOT IN (SELECT other FROM links WHERE one < other)
    UNION
    SELECT origin, other FROM reachable JOIN links ON one = member_id
)
SELECT member_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reachable
GROUP BY member_id
