WITH cohorts AS (
    SELECT member_id,
           CAST(date_trunc('week', signed_up_at) AS DATE) AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM members
)
SELECT cohort_week,
       CAST((CAST(event_time AS DATE) - cohort_week) // 7 AS INT) AS week_no,
       cohort_size,
       count(DISTINCT member_id) AS active_members,
       active_members / cohort_size AS retention
FROM cohorts
JOIN activity_log USING (member_id)
WHERE event_time >= cohort_week
GROUP BY cohort_week, week_no, cohort_size
