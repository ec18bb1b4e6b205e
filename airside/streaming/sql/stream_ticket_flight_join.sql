WITH message AS ({{parsed_messages}})
SELECT ticket.message_id, ticket.flight_id, flight.message_id AS flight_message_id, flight.flight_status,
       date_diff('microsecond', flight.publish_time, ticket.publish_time) / 1e6 AS lag_seconds
FROM (FROM message WHERE is_ticket AND flight_id IS NOT NULL) ticket
LEFT JOIN (FROM message WHERE is_flight) flight
  ON flight.flight_id = ticket.flight_id
 AND flight.publish_time BETWEEN ticket.publish_time - INTERVAL 6 HOURS AND ticket.publish_time
QUALIFY row_number() OVER (PARTITION BY ticket.message_id ORDER BY flight.publish_time DESC, flight.message_id DESC) = 1
