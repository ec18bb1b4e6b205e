WITH RECURSIVE seat AS (
    SELECT * FROM ({{complete_tickets}}) JOIN ({{flown_flights}}) USING (flight_id)
), source AS (
    SELECT passport_no, citizenship FROM staff
    WHERE airline_name = 'Velmora Skyways' AND passport_no || citizenship IS NOT NULL
), contact AS (
    SELECT passport_no, citizenship, '-infinity'::TIMESTAMP AS exposed_at, NULL::VARCHAR AS flight_id FROM source
    UNION
    SELECT seat.passport_no, seat.citizenship, seat.arrival_time, seat.flight_id
    FROM (
        SELECT DISTINCT seat.flight_id, unnest([seat_no::BIGINT - 1, seat_no, seat_no::BIGINT + 1]) AS seat_no
        FROM contact JOIN seat USING (passport_no, citizenship)
        WHERE departure_time >= exposed_at
    ) JOIN seat USING (flight_id, seat_no)
)
SELECT * FROM contact ANTI JOIN source USING (passport_no, citizenship)
QUALIFY row_number() OVER (PARTITION BY passport_no, citizenship ORDER BY exposed_at, flight_id) = 1
