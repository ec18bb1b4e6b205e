-- Each message once, with its kinds, its typed values and its fault as a flight and as a ticket.
SELECT message_id, publish_time, payload, is_object, members,
       is_object AND map_contains(members, 'Flight_Status') AS is_flight,
       is_object AND map_contains(members, 'Passport_No') AS is_ticket,
       members['Flight_ID'] AS flight_id,
       members['Flight_Status'] AS flight_status,
       members['Aircraft_ID'] AS aircraft_id,
       members['Destination_airport'] AS destination_airport,
       members['Departure_airport'] AS departure_airport,
       try_cast(regexp_extract(members['Departure_Time'], {{time_pattern}}, 1) AS TIMESTAMP) AS departure_time,
       try_cast(regexp_extract(members['Arrival_Time'], {{time_pattern}}, 1) AS TIMESTAMP) AS arrival_time,
       members['Passport_No'] AS passport_no,
       members['Citizenship'] AS citizenship,
       try_cast(regexp_extract(members['Seat_No'], '^(-?\d{1,9})(\.\d+)?$', 1) AS INTEGER) AS seat_no,
       CASE WHEN NOT is_flight THEN NULL
            WHEN NOT list_has_all(map_keys(members), ['Flight_ID', 'Aircraft_ID', 'Destination_airport',
                 'Departure_airport', 'Departure_Time', 'Arrival_Time']) THEN 'missing_key'
            WHEN members['Departure_Time'] IS NOT NULL AND departure_time IS NULL
              OR members['Arrival_Time'] IS NOT NULL AND arrival_time IS NULL THEN 'bad_value' END AS flight_fault,
       CASE WHEN NOT is_ticket THEN NULL
            WHEN NOT list_has_all(map_keys(members), ['Citizenship', 'Seat_No', 'Flight_ID']) THEN 'missing_key'
            WHEN members['Seat_No'] IS NOT NULL AND seat_no IS NULL THEN 'bad_value' END AS ticket_fault,
       (passport_no || citizenship || seat_no || flight_id) IS NOT NULL AS is_complete_ticket
FROM ({{decoded_messages}})
