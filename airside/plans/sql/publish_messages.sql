SELECT DISTINCT flight_id, 0::BIGINT AS seq, 'flight' AS kind, NULL AS passport_no, NULL AS citizenship, NULL AS seat_no,
       json_object('Flight_ID', flight_id, 'Flight_Status', flight_status, 'Aircraft_ID', aircraft_id,
                   'Destination_airport', destination_airport, 'Departure_airport', departure_airport,
                   'Departure_Time', strftime(departure_time, '%Y-%m-%d %H:%M'),
                   'Arrival_Time', strftime(arrival_time, '%Y-%m-%d %H:%M'))::VARCHAR AS payload
FROM flights
UNION ALL
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY seat_no, passport_no, citizenship), 'ticket',
       passport_no, citizenship, seat_no,
       json_object('Passport_No', passport_no, 'Citizenship', citizenship, 'Seat_No', seat_no, 'Flight_ID', flight_id)::VARCHAR
FROM (SELECT DISTINCT * FROM tickets) SEMI JOIN flights USING (flight_id)
