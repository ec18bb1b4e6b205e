SELECT flight_id,
       count(*) FILTER (is_flight AND flight_fault IS NULL) AS warehouse_flights,
       count(*) FILTER (is_ticket AND ticket_fault IS NULL) AS warehouse_tickets,
       (warehouse_flights > 0 AND flight_id IS NOT NULL)::BIGINT AS store_flights,
       store_flights * count(DISTINCT (passport_no, citizenship, seat_no)) FILTER (is_complete_ticket) AS store_tickets
FROM ({{parsed_messages}})
GROUP BY flight_id
HAVING warehouse_flights + warehouse_tickets > 0
