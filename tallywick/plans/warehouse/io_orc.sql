SELECT * EXCLUDE (signup_form), signup_form IS NOT NULL AS has_form, signup_form.*
FROM accounts
