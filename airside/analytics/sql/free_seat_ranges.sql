WITH free AS (
    SELECT *, seat_no - row_number() OVER (PARTITION BY flight_id ORDER BY seat_no) AS run
    FROM (SELECT flight_id, unnest(generate_series(1, seats_qty))::INTEGER AS seat_no FROM ({{equipped_flights}}))
    ANTI JOIN tickets USING (flight_id, seat_no)
)
SELECT flight_id, min(seat_no) AS first_seat, max(seat_no) AS last_seat, count(*)::INTEGER AS free_seats
FROM free GROUP BY flight_id, run
