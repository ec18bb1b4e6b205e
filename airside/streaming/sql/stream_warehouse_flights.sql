SELECT message_id, flight_id, flight_status, aircraft_id, destination_airport, departure_airport, departure_time,
       arrival_time, publish_time::DATE AS ingest_date
FROM ({{parsed_messages}}) WHERE is_flight AND flight_fault IS NULL
