SELECT (row_number() OVER (ORDER BY flight_id, seat_no, passport_no, citizenship))::INTEGER AS row_no, *
FROM tickets QUALIFY row_no <= 30
