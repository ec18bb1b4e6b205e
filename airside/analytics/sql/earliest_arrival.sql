-- The fewest legs with which each flight can be boarded.
WITH RECURSIVE leg AS (
    SELECT * FROM ({{flown_flights}}) WHERE departure_airport || destination_airport IS NOT NULL
), boarded(flight_id, airport, arrival_time, legs) USING KEY (flight_id) AS (
    SELECT flight_id, destination_airport, arrival_time, 1 FROM leg
    WHERE departure_airport = 'SYD' AND departure_time >= '2025-01-15'
    UNION ALL
    SELECT DISTINCT leg.flight_id, leg.destination_airport, leg.arrival_time, boarded.legs + 1
    FROM boarded JOIN leg
      ON leg.departure_airport = boarded.airport AND leg.departure_time >= boarded.arrival_time + INTERVAL 45 MINUTES
    WHERE leg.flight_id NOT IN (SELECT flight_id FROM recurring.boarded)
)
SELECT airport, arrival_time, legs FROM boarded WHERE airport <> 'SYD'
QUALIFY row_number() OVER (PARTITION BY airport ORDER BY arrival_time, legs) = 1
