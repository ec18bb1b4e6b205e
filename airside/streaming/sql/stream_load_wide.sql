WITH member AS (
    SELECT message_id, lower(entry.key) AS key, arg_max_null(entry.value ->> '$', entry.id) AS text
    FROM ({{decoded_messages}}), json_each(CASE WHEN is_object THEN payload END) entry
    GROUP BY ALL
)
SELECT message_id, field['flight_id'] AS flight_id, field['flight_status'] AS flight_status,
       field['aircraft_id'] AS aircraft_id, field['model_id'] AS model_id,
       field['destination_airport'] AS destination_airport, field['departure_airport'] AS departure_airport,
       try_cast(regexp_extract(field['departure_time'], {{time_pattern}}, 1) AS TIMESTAMP) AS departure_time,
       try_cast(regexp_extract(field['arrival_time'], {{time_pattern}}, 1) AS TIMESTAMP) AS arrival_time,
       field['passport_no'] AS passport_no,
       try_cast(regexp_extract(field['seat_no'], '^(-?\d{1,9})(\.\d+)?$', 1) AS BIGINT) AS seat_no,
       publish_time::DATE AS ingest_date
FROM ({{decoded_messages}})
LEFT JOIN (SELECT message_id, map_from_entries(list((key, text))) AS field FROM member GROUP BY ALL) USING (message_id)
WHERE is_object AND (field['departure_time'] IS NULL) = (departure_time IS NULL)
  AND (field['arrival_time'] IS NULL) = (arrival_time IS NULL) AND (field['seat_no'] IS NULL) = (seat_no IS NULL)
