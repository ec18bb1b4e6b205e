SELECT DISTINCT passport_no, citizenship, seat_no FROM tickets WHERE lower(rtrim(flight_id, ' ')) = 'zz000'
