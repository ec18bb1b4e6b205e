SELECT airport, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals,
       count(*) AS movements, count(DISTINCT airline_name) AS airlines
FROM (
    SELECT unnest([departure_airport, destination_airport]) AS airport, unnest([true, false]) AS leaves, airline_name
    FROM (SELECT DISTINCT * FROM flights) LEFT JOIN aircraft USING (aircraft_id)
)
WHERE airport IS NOT NULL
GROUP BY airport
QUALIFY movements > avg(count(*)) OVER ()
