SELECT DISTINCT *, false AS inserted FROM flights
UNION ALL BY NAME
SELECT flight_id, flight_status, aircraft_id, true AS inserted
FROM ({{parsed_messages}})
WHERE is_flight AND length(flight_id) <= 255 AND flight_id NOT IN (SELECT flight_id FROM flights)
  AND coalesce(length(flight_status), 0) <= 10
  AND (aircraft_id IS NULL OR aircraft_id IN (SELECT aircraft_id FROM aircraft))
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY message_id) = 1
