SELECT DISTINCT * FROM flights WHERE arrival_time > departure_time AND flight_status IS DISTINCT FROM 'Cancelled'
