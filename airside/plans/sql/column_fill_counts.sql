WITH field AS (
    SELECT 'people' AS table_name, * FROM people UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tickets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flights', * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(field.table_name) AS row_count, count(text) AS non_null,
       count(DISTINCT text) AS distinct_values
FROM (SELECT table_name, column_name FROM information_schema.columns WHERE table_name IN ('flights', 'tickets', 'people'))
LEFT JOIN field USING (table_name, column_name)
GROUP BY ALL
