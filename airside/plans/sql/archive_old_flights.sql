SELECT CASE WHEN arrival_time < '2025-02-01' THEN 'archive' ELSE 'live' END AS location, flight_id,
       (flight.flight_id IS NOT NULL)::BIGINT AS flight_rows, coalesce(sold, 0) AS ticket_rows
FROM (SELECT DISTINCT * FROM flights) flight FULL JOIN ({{ticket_counts}}) USING (flight_id)
