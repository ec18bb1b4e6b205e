WITH leg AS (SELECT * FROM ({{trips}}) JOIN ({{flown_flights}}) USING (flight_id))
SELECT a.departure_airport AS origin, a.destination_airport AS via_airport, b.destination_airport AS destination,
       count(*) AS transfers, avg(date_diff('microsecond', a.arrival_time, b.departure_time)) / 6e7 AS mean_wait_minutes
FROM leg a JOIN leg b USING (passport_no, citizenship)
WHERE b.departure_airport = a.destination_airport AND b.destination_airport <> a.departure_airport
  AND b.departure_time BETWEEN a.arrival_time + INTERVAL 30 MINUTES AND a.arrival_time + INTERVAL 6 HOURS
GROUP BY ALL
