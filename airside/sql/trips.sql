SELECT DISTINCT passport_no, citizenship, flight_id FROM tickets WHERE passport_no || citizenship || flight_id IS NOT NULL
