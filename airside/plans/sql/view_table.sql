SELECT * FROM flights WHERE departure_airport = 'SYD' AND (flight_status = 'Delayed' OR arrival_time <= departure_time)
