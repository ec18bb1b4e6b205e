WITH latest AS (
    SELECT flight_id, flight_status, aircraft_id, destination_airport, departure_airport, departure_time, arrival_time, message_id
    FROM ({{parsed_messages}}) WHERE is_flight AND flight_fault IS NULL AND flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY publish_time DESC, message_id DESC) = 1
), same AS (
    SELECT * EXCLUDE (message_id) FROM latest INTERSECT SELECT * FROM flights
)
SELECT * EXCLUDE (message_id),
       CASE WHEN flight_id IN (SELECT flight_id FROM same) THEN 'unchanged'
            WHEN flight_id IN (SELECT flight_id FROM flights) THEN 'updated' ELSE 'inserted' END AS change_kind,
       message_id AS last_message_id
FROM latest
UNION ALL
SELECT DISTINCT *, 'unchanged', NULL FROM flights ANTI JOIN latest USING (flight_id)
