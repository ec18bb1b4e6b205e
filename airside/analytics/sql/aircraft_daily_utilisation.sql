WITH dated AS (
    SELECT *, unnest(range(departure_time::DATE::TIMESTAMP, arrival_time, INTERVAL 1 DAY)) AS midnight
    FROM ({{flown_flights}}) WHERE aircraft_id IS NOT NULL
), edge AS (
    SELECT aircraft_id, midnight::DATE AS flight_date, unnest([1, -1]) AS step,
           unnest([greatest(departure_time, midnight), least(arrival_time, midnight + INTERVAL 1 DAY)]) AS instant
    FROM dated
), stretch AS (
    SELECT *, sum(step) OVER sweep AS airborne, date_diff('microsecond', instant, lead(instant) OVER sweep) AS micros
    FROM edge WINDOW sweep AS (PARTITION BY aircraft_id, flight_date ORDER BY instant)
)
SELECT aircraft_id, flight_date, count(*) FILTER (step = 1) AS flights, sum(micros) FILTER (airborne > 0) / 6e7 AS airborne_minutes
FROM stretch GROUP BY ALL
