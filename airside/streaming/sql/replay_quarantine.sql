WITH quarantined AS (
    FROM ({{parsed_messages}})
    WHERE NOT (is_flight OR is_ticket) OR flight_fault IS NOT NULL OR ticket_fault IS NOT NULL
), spelled AS (
    SELECT *, coalesce(map_keys(members), []) AS keys,
           if('Aircraft_ID' IN keys, 'Aircraft_ID', 'aircraft_ID') AS aircraft_key,
           if('Destination_airport' IN keys, 'Destination_airport', 'Destination_Airport') AS destination_key,
           if('Departure_airport' IN keys, 'Departure_airport', 'Departure_Airport') AS departure_key,
           if('Passport_No' IN keys, 'Passport_No', 'passport_no') AS passport_key
    FROM quarantined
), judged AS (
    SELECT *, passport_key IN keys AS becomes_ticket,
           is_flight
               AND list_has_all(keys, ['Flight_ID', aircraft_key, destination_key, departure_key, 'Departure_Time',
                                       'Arrival_Time'])
               AND (members['Departure_Time'] IS NULL OR departure_time IS NOT NULL)
               AND (members['Arrival_Time'] IS NULL OR arrival_time IS NOT NULL) AS sound_flight,
           list_has_all(keys, [passport_key, 'Citizenship', 'Seat_No', 'Flight_ID'])
               AND (members['Seat_No'] IS NULL OR seat_no IS NOT NULL) AS sound_ticket,
           sound_flight AND flight_fault IS NOT NULL AS flight_recovered,
           sound_ticket AND (NOT is_ticket OR ticket_fault IS NOT NULL) AS ticket_recovered
    FROM spelled
)
SELECT message_id, flight_recovered, ticket_recovered,
       NOT (is_flight OR becomes_ticket) OR is_flight AND NOT sound_flight OR becomes_ticket AND NOT sound_ticket
           AS still_quarantined,
       CASE WHEN flight_recovered OR ticket_recovered THEN flight_id END AS flight_id,
       CASE WHEN flight_recovered THEN flight_status END AS flight_status,
       CASE WHEN flight_recovered THEN members[aircraft_key] END AS aircraft_id,
       CASE WHEN flight_recovered THEN members[destination_key] END AS destination_airport,
       CASE WHEN flight_recovered THEN members[departure_key] END AS departure_airport,
       CASE WHEN flight_recovered THEN departure_time END AS departure_time,
       CASE WHEN flight_recovered THEN arrival_time END AS arrival_time,
       CASE WHEN ticket_recovered THEN members[passport_key] END AS passport_no,
       CASE WHEN ticket_recovered THEN citizenship END AS citizenship,
       CASE WHEN ticket_recovered THEN seat_no END AS seat_no
FROM judged
