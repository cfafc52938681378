SELECT member_id, lower(nfc_normalize(strip_accents(full_name))) AS search_key
FROM members
