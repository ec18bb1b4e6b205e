SELECT window_start, citizenship, count(*) AS tickets, count(DISTINCT flight_id) AS flights
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, publish_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({{parsed_messages}}) WHERE is_ticket AND citizenship IS NOT NULL
)
GROUP BY ALL
