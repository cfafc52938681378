-- DuckDB changes case one code point for one, so the letters that grow are replaced first.
WITH cleaned AS (
    SELECT *,
           nullif(trim(regexp_replace(full_name, '[ \t\r\n\x{00A0}]+', ' ', 'g'), ' '), '')
               AS clean_name,
           repeat('0', greatest(14 - length(CAST(member_id AS TEXT)), 0)) || member_id
               AS member_code
    FROM members
)
SELECT member_id, clean_name,
       upper(replace(clean_name, 'ß', 'SS')) AS upper_name,
       CAST(length(clean_name) AS INT) AS name_length,
       left(clean_name, 3) AS name_prefix,
       nullif(lower(replace(trim(email, ' '), 'İ', 'i' || chr(775))), '') AS email_key,
       member_code,
       concat_ws(' / ', member_code, clean_name, channel) AS display_label
FROM cleaned
