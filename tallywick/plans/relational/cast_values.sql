WITH answers AS (
    SELECT account_id,
           trim(signup_form.staff, ' ') AS staff_text,
           trim(signup_form.budget, ' ') AS budget_text,
           trim(signup_form.founded_on, ' ') AS founded_text,
           trim(signup_form.consent, ' ') AS consent_text
    FROM accounts
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(staff_text, '[+-]?[0-9]+')
                THEN TRY_CAST(staff_text AS INT) END AS staff,
           CASE WHEN regexp_full_match(budget_text, '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(budget_text AS DECIMAL(12,2)) END AS budget,
           CASE WHEN regexp_full_match(founded_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND founded_text >= '0001'
                THEN TRY_CAST(founded_text AS DATE) END AS founded_on,
           CASE WHEN lower(consent_text) IN ('true', 'yes', 'y', '1') THEN true
                WHEN lower(consent_text) IN ('false', 'no', 'n', '0') THEN false END AS consent
    FROM answers
)
SELECT account_id, staff, budget, founded_on, consent,
       CAST(staff_text IS NOT NULL AND staff IS NULL AS INT)
       + CAST(budget_text IS NOT NULL AND budget IS NULL AS INT)
       + CAST(founded_text IS NOT NULL AND founded_on IS NULL AS INT)
       + CAST(consent_text IS NOT NULL AND consent IS NULL AS INT) AS failed_fields
FROM typed
