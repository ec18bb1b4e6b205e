WITH leg AS (
    SELECT *, row_number() OVER legs AS place,
           (departure_airport = lag(destination_airport) OVER legs AND departure_time
            BETWEEN lag(arrival_time) OVER legs AND lag(arrival_time) OVER legs + INTERVAL 6 HOURS) IS NOT TRUE AS starts
    FROM ({{trips}}) JOIN ({{flown_flights}}) USING (flight_id)
    WHERE departure_airport || destination_airport IS NOT NULL
    WINDOW legs AS (PARTITION BY passport_no, citizenship ORDER BY departure_time, flight_id)
)
SELECT passport_no, citizenship, journey_no, arg_min(departure_airport, place) AS origin,
       arg_max(destination_airport, place) AS destination, arg_min(departure_time, place) AS start_time,
       arg_max(arrival_time, place) AS end_time, count(*)::INTEGER AS legs
FROM (SELECT *, (sum(starts::INTEGER) OVER (PARTITION BY passport_no, citizenship ORDER BY place))::INTEGER AS journey_no FROM leg)
GROUP BY ALL
