WITH periods AS (
    SELECT account_id, subscription_id, starts_on, coalesce(ends_on, DATE 'infinity') AS ends_on
    FROM subscriptions
),
marked AS (
    SELECT *, starts_on > max(ends_on) OVER earlier AS after_gap
    FROM periods
    WHERE ends_on > starts_on
    WINDOW earlier AS (
        PARTITION BY account_id ORDER BY starts_on, subscription_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *,
           1 + count(*) FILTER (after_gap) OVER (PARTITION BY account_id ORDER BY starts_on)
               AS spell
    FROM marked
)
SELECT account_id, CAST(spell AS INT) AS spell_no,
       min(starts_on) AS spell_start,
       nullif(max(ends_on), DATE 'infinity') AS spell_end,
       count(*) AS subscription_count,
       CAST(spell_start - lag(spell_end) OVER (PARTITION BY account_id ORDER BY spell) AS INT)
           AS gap_days
FROM numbered
GROUP BY account_id, spell
