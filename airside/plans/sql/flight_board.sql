SELECT DISTINCT flight_id, flight_status, destination_airport, departure_airport, departure_time, arrival_time, aircraft_id
FROM flights
