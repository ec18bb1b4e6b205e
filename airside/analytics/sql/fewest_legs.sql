WITH RECURSIVE route AS (
    SELECT DISTINCT departure_airport AS origin, destination_airport AS destination FROM flights
    WHERE departure_airport <> destination_airport AND flight_status IS DISTINCT FROM 'Cancelled'
), chain(origin, destination, legs) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1 FROM route
    UNION ALL
    SELECT DISTINCT chain.origin, route.destination, chain.legs + 1
    FROM chain JOIN route ON route.origin = chain.destination
    WHERE route.destination <> chain.origin AND NOT EXISTS (
        SELECT 1 FROM recurring.chain known WHERE known.origin = chain.origin AND known.destination = route.destination)
)
SELECT * FROM chain
