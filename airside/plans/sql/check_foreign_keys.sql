WITH child AS (
    SELECT 'aircraft.airline_name' AS reference, [airline_name] AS key FROM aircraft
    UNION ALL SELECT 'aircraft.model_id', [model_id] FROM aircraft
    UNION ALL SELECT 'staff.airline_name', [airline_name] FROM staff
    UNION ALL SELECT 'staff.person', [passport_no, citizenship] FROM staff
    UNION ALL SELECT 'flights.aircraft_id', [aircraft_id] FROM flights
    UNION ALL SELECT 'flights.departure_airport', [departure_airport] FROM flights
    UNION ALL SELECT 'flights.destination_airport', [destination_airport] FROM flights
    UNION ALL SELECT 'tickets.flight_id', [flight_id] FROM tickets
    UNION ALL SELECT 'tickets.person', [passport_no, citizenship] FROM tickets
), parent AS (
    SELECT 'airline' AS target, [airline_name] AS key FROM airlines
    UNION SELECT 'model', [model_id] FROM airplane_models
    UNION SELECT 'aircraft', [aircraft_id] FROM aircraft
    UNION SELECT 'airport', [iata_code] FROM ({{large_airports}})
    UNION SELECT 'flight', [flight_id] FROM flights
    UNION SELECT 'person', [passport_no, citizenship] FROM people
), judged AS (
    SELECT reference, child.key, list_count(child.key) = len(child.key) AS complete, parent.key IS NULL AS unmatched
    FROM (VALUES
        ('aircraft.airline_name', 'airline'), ('aircraft.model_id', 'model'), ('staff.airline_name', 'airline'),
        ('staff.person', 'person'), ('flights.aircraft_id', 'aircraft'), ('flights.departure_airport', 'airport'),
        ('flights.destination_airport', 'airport'), ('tickets.flight_id', 'flight'), ('tickets.person', 'person')
    ) declared(reference, target)
    LEFT JOIN child USING (reference)
    LEFT JOIN parent USING (target, key)
)
SELECT reference, count(key) AS child_rows, count(*) FILTER (NOT complete) AS null_rows,
       count(*) FILTER (complete AND unmatched) AS orphan_rows,
       count(DISTINCT key) FILTER (complete AND unmatched) AS orphan_keys
FROM judged GROUP BY ALL
