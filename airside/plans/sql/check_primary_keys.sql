WITH keyed AS (
    SELECT 'airlines' AS table_name, [airline_name] AS key, to_json(t) AS whole FROM airlines t
    UNION ALL SELECT 'airplane_models', [model_id], to_json(t) FROM airplane_models t
    UNION ALL SELECT 'aircraft', [aircraft_id], to_json(t) FROM aircraft t
    UNION ALL SELECT 'airport_codes', [iata_code], to_json(t) FROM airport_codes t WHERE airport_type = 'large_airport'
    UNION ALL SELECT 'flights', [flight_id], to_json(t) FROM flights t
    UNION ALL SELECT 'people', [passport_no, citizenship], to_json(t) FROM people t
    UNION ALL SELECT 'staff', [passport_no, citizenship], to_json(t) FROM staff t
    UNION ALL SELECT 'tickets', [passport_no, citizenship, seat_no::VARCHAR, flight_id], to_json(t) FROM tickets t
), per_key AS (
    SELECT table_name, list_count(key) = len(key) AS complete, count(*) AS copies, count(DISTINCT whole) AS variants
    FROM keyed GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (complete) AS distinct_keys,
       count(*) FILTER (complete AND copies > 1) AS repeated_keys,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys,
       row_count - null_key_rows - distinct_keys AS surplus_rows
FROM unnest(['airlines', 'airplane_models', 'aircraft', 'airport_codes', 'flights', 'people', 'staff', 'tickets']) t(table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
