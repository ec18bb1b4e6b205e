WITH message AS (SELECT * FROM ({{parsed_messages}}) WHERE flight_id IS NOT NULL
), flight AS (
    SELECT flight_id, arg_min(aircraft_id, message_id) AS aircraft_id
    FROM message WHERE is_flight AND aircraft_id IS NOT NULL GROUP BY ALL
), passenger AS (
    SELECT flight_id, passport_no, citizenship, min(publish_time) AS joined_at
    FROM message WHERE passport_no || citizenship IS NOT NULL GROUP BY ALL
)
SELECT flight_id, seats_qty AS seats, count(*) OVER (PARTITION BY flight_id) AS passengers, joined_at AS alert_time
FROM passenger JOIN flight USING (flight_id) JOIN aircraft USING (aircraft_id) JOIN airplane_models USING (model_id)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY joined_at) - 1 = seats_qty
