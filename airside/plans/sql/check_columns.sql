WITH field AS (
    SELECT 'people' AS table_name, * FROM people UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flights', * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, unnest(names) AS column_name, rule, longest
    FROM (VALUES
        ('tickets', 'not_null', NULL, ['passport_no', 'citizenship', 'seat_no', 'flight_id']),
        ('tickets', 'too_long', 255, ['passport_no', 'flight_id']),
        ('tickets', 'too_long', 3, ['citizenship']),
        ('people', 'not_null', NULL, ['passport_no', 'citizenship']),
        ('people', 'too_long', 255, ['passport_no', 'first_name', 'last_name']),
        ('people', 'too_long', 3, ['citizenship']),
        ('people', 'bad_date', NULL, ['dob']),
        ('flights', 'not_null', NULL, ['flight_id']),
        ('flights', 'too_long', 255, ['flight_id', 'aircraft_id']),
        ('flights', 'too_long', 10, ['flight_status']),
        ('flights', 'too_long', 3, ['destination_airport', 'departure_airport'])
    ) rules(table_name, rule, longest, names)
)
SELECT table_name, column_name, rule,
       count(*) FILTER (field.table_name IS NOT NULL AND CASE rule
           WHEN 'not_null' THEN text IS NULL
           WHEN 'too_long' THEN length(text) > longest
           ELSE text IS NOT NULL AND try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL END) AS violations,
       count(field.table_name) AS rows_checked
FROM declared LEFT JOIN field USING (table_name, column_name)
GROUP BY ALL
