SELECT flight_id, aircraft_id, (row_number() OVER legs)::INTEGER AS leg_no, lag(flight_id) OVER legs AS previous_flight_id,
       date_diff('microsecond', lag(arrival_time) OVER legs, departure_time) / 6e7 AS ground_minutes,
       (lag(destination_airport) OVER legs <> departure_airport) IS TRUE AS out_of_place,
       (departure_time < max(arrival_time) OVER (legs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS TRUE AS double_booked
FROM ({{flown_flights}})
WHERE aircraft_id IS NOT NULL
WINDOW legs AS (PARTITION BY aircraft_id ORDER BY departure_time, flight_id)
