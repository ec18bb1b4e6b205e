SELECT DISTINCT *, flight_status IS NOT DISTINCT FROM 'Cancelled' AS blocked
FROM flights
WHERE NOT blocked OR flight_id IN (SELECT flight_id FROM tickets)
