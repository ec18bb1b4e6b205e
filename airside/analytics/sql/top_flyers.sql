SELECT airline_name,
       (row_number() OVER (PARTITION BY airline_name ORDER BY count(*) DESC, passport_no, citizenship))::INTEGER AS place,
       passport_no, citizenship, count(*) AS trips
FROM ({{trips}}) JOIN ({{equipped_flights}}) USING (flight_id)
WHERE flight_status IS DISTINCT FROM 'Cancelled' AND airline_name IS NOT NULL
GROUP BY airline_name, passport_no, citizenship
QUALIFY place <= 10
