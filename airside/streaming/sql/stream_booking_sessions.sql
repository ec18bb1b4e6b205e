WITH ticket AS (
    SELECT flight_id, publish_time,
           (lag(publish_time) OVER (PARTITION BY flight_id ORDER BY publish_time) >= publish_time - INTERVAL 10 MINUTES)
               IS NOT TRUE AS starts
    FROM ({{parsed_messages}}) WHERE is_ticket AND flight_id IS NOT NULL
)
SELECT flight_id, min(publish_time) AS session_start, max(publish_time) AS session_end, count(*) AS tickets
FROM (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY flight_id ORDER BY publish_time) AS burst FROM ticket)
GROUP BY flight_id, burst
