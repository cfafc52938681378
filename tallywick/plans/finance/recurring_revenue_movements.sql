WITH months AS (
    SELECT CAST(unnest(generate_series(
               date_trunc('month', min(starts_on)), max(starts_on), INTERVAL 1 MONTH
           )) AS DATE) AS month_start
    FROM subscriptions
),
revenue AS (
    SELECT account_id, month_start,
           coalesce(sum(monthly_fee) FILTER (
               monthly_fee >= 0
               AND starts_on <= last_day(month_start)
               AND (ends_on IS NULL OR ends_on > last_day(month_start))
           ), 0) AS this,
           coalesce(lag(this) OVER (PARTITION BY account_id ORDER BY month_start), 0) AS previous
    FROM subscriptions, months
    GROUP BY account_id, month_start
)
SELECT month_start,
       sum(previous) AS opening,
       coalesce(sum(this) FILTER (previous = 0), 0) AS gained,
       coalesce(sum(this - previous) FILTER (this > previous AND previous > 0), 0) AS expanded,
       coalesce(sum(previous - this) FILTER (previous > this AND this > 0), 0) AS contracted,
       coalesce(sum(previous) FILTER (this = 0), 0) AS lost,
       sum(this) AS closing,
       count(*) FILTER (this > 0) AS paying_accounts
FROM revenue
GROUP BY month_start
