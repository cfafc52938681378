SELECT ticket_id,
       timezone('Europe/Berlin', timezone('UTC', opened_at)) AS local_time,
       CAST(isoyear(local_time) AS INT) AS iso_year,
       CAST(week(local_time) AS INT) AS iso_week,
       CAST(isodow(local_time) AS INT) AS iso_weekday,
       CAST(date_trunc('quarter', local_time) AS DATE) AS quarter_start,
       last_day(local_time) AS month_end,
       CAST(local_time + INTERVAL 1 MONTH AS DATE) AS follow_up_on,
       strftime(local_time, '%d.%m.%Y %H:%M') AS local_label,
       CAST(CAST(closed_at AS DATE) - CAST(opened_at AS DATE) AS INT) AS days_open,
       (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS open_seconds
FROM tickets
