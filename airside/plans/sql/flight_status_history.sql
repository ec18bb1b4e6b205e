WITH numbered AS (
    SELECT flight_id, flight_status, publish_time,
           row_number() OVER (PARTITION BY flight_id ORDER BY publish_time, message_id) AS place,
           row_number() OVER (PARTITION BY flight_id, flight_status ORDER BY publish_time, message_id) AS place_in_status
    FROM ({{parsed_messages}}) WHERE is_flight AND flight_id IS NOT NULL
)
SELECT flight_id, (row_number() OVER runs)::INTEGER AS version_no, flight_status, min(publish_time) AS valid_from,
       lead(min(publish_time)) OVER runs AS valid_to, count(*) AS messages
FROM numbered
GROUP BY flight_id, flight_status, place - place_in_status
WINDOW runs AS (PARTITION BY flight_id ORDER BY min(place))
