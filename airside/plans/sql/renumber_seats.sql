SELECT flight_id, passport_no, citizenship, min(seat_no) AS old_seat,
       row_number() OVER (PARTITION BY flight_id ORDER BY min(seat_no), passport_no, citizenship) AS new_seat
FROM tickets
WHERE flight_id || passport_no || citizenship IS NOT NULL
GROUP BY flight_id, passport_no, citizenship
