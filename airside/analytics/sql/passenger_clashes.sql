WITH leg AS (SELECT * FROM ({{trips}}) JOIN ({{flown_flights}}) USING (flight_id))
SELECT passport_no, citizenship, a.flight_id AS flight_a, b.flight_id AS flight_b,
       date_diff('microsecond', greatest(a.departure_time, b.departure_time), least(a.arrival_time, b.arrival_time)) / 6e7
           AS overlap_minutes
FROM leg a JOIN leg b USING (passport_no, citizenship)
WHERE a.flight_id < b.flight_id AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
