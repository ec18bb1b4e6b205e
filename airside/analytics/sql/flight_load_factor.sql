SELECT flight_id, airline_name, seats_qty AS seats, count(passport_no) AS passengers,
       CASE WHEN seats > 0 THEN passengers / seats END AS load_factor, passengers > seats AS overbooked
FROM ({{equipped_flights}}) LEFT JOIN ({{trips}}) USING (flight_id)
GROUP BY flight_id, airline_name, seats_qty
