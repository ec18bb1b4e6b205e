SELECT employee.airline_name, count(DISTINCT (passport_no, citizenship)) AS employees,
       count(DISTINCT (passport_no, citizenship)) FILTER (flight_id IS NOT NULL) AS travellers,
       count(*) FILTER (trip.airline_name = employee.airline_name) AS own_trips,
       count(*) FILTER (trip.airline_name <> employee.airline_name) AS other_trips,
       count(flight_id) FILTER (trip.airline_name IS NULL) AS unknown_trips
FROM (SELECT DISTINCT passport_no, citizenship, airline_name FROM staff) employee
LEFT JOIN (SELECT * FROM ({{trips}}) JOIN ({{equipped_flights}}) USING (flight_id)) trip USING (passport_no, citizenship)
WHERE passport_no || citizenship || employee.airline_name IS NOT NULL
GROUP BY ALL
