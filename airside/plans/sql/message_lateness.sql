WITH message AS (
    SELECT publish_time, count(*) AS copies,
           date_diff('microsecond', publish_time, max(publish_time) OVER (ORDER BY message_id)) / 1e6 AS late
    FROM messages GROUP BY message_id, publish_time
)
SELECT publish_time::DATE AS publish_date, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (late > 60) AS late_minute, count(*) FILTER (late > 3600) AS late_hour,
       count(*) FILTER (late > 86400) AS late_day, max(late) AS max_late_seconds
FROM message GROUP BY ALL
