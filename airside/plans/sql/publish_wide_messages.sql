SELECT passport_no, citizenship, seat_no, flight_id, flight_status,
       strftime(departure_time, '%Y-%m-%dT%H:%M:%S.%gZ') AS departure_text,
       json_object('Flight_ID', flight_id, 'Flight_Status', flight_status, 'Aircraft_ID', aircraft_id,
                   'Destination_airport', destination_airport, 'Departure_airport', departure_airport,
                   'Departure_Time', departure_text, 'Arrival_Time', strftime(arrival_time, '%Y-%m-%dT%H:%M:%S.%gZ'),
                   'Passport_No', passport_no, 'Citizenship', citizenship, 'Seat_No', seat_no)::VARCHAR AS payload
FROM (SELECT DISTINCT * FROM tickets) JOIN (SELECT DISTINCT * FROM flights) USING (flight_id)
