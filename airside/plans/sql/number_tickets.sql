SELECT row_number() OVER (ORDER BY flight_id, seat_no, passport_no, citizenship) AS serial_no,
       printf('TK%05d', serial_no) AS ticket_id, *
FROM (SELECT DISTINCT * FROM tickets)
