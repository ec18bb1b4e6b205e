WITH sent AS (
    SELECT key_name, members[key_name] AS text, try_cast(regexp_extract(text, {{time_pattern}}, 1) AS TIMESTAMP) AS meant
    FROM (SELECT members, unnest(['Departure_Time', 'Arrival_Time']) AS key_name FROM ({{decoded_messages}}))
)
SELECT key_name, regexp_replace(text, '\d', '9', 'g') AS spelling, count(*) AS messages, count(meant) AS readable,
       min(meant) AS earliest, max(meant) AS latest
FROM sent WHERE text IS NOT NULL GROUP BY ALL
