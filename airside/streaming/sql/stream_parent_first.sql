WITH message AS ({{parsed_messages}}
), announced AS (
    SELECT flight_id, min(message_id) AS announced_in FROM message WHERE is_flight GROUP BY ALL
), ticket AS (
    SELECT passport_no, citizenship, seat_no, flight_id, min(message_id) AS first_message_id
    FROM message WHERE is_complete_ticket GROUP BY ALL
)
SELECT ticket.*,
       CASE WHEN flight_id IN (SELECT flight_id FROM flights) OR announced_in <= first_message_id THEN 'direct'
            WHEN announced_in IS NOT NULL THEN 'waited' ELSE 'pending' END AS state
FROM ticket LEFT JOIN announced USING (flight_id)
