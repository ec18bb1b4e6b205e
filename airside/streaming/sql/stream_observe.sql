WITH delivery AS (
    SELECT messages.*, CASE WHEN NOT is_object THEN 'not_object' WHEN is_flight AND is_ticket THEN 'both'
                            WHEN is_flight THEN 'flight' WHEN is_ticket THEN 'ticket' ELSE 'unrouted' END AS route
    FROM messages JOIN ({{parsed_messages}}) USING (message_id)
)
SELECT route, count(message_id) AS deliveries, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       max(publish_time) AS last_publish_time
FROM unnest(['flight', 'ticket', 'both', 'unrouted', 'not_object']) routes(route) LEFT JOIN delivery USING (route)
GROUP BY ALL
