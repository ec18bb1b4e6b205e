SELECT * FROM (
    SELECT message_id, unnest(['none', 'flight', 'ticket']) AS branch,
           unnest([CASE WHEN NOT is_object THEN 'not_object' WHEN NOT is_flight AND NOT is_ticket THEN 'unrouted' END,
                   coalesce(flight_fault, CASE WHEN is_flight AND flight_id IS NULL THEN 'null_key' END),
                   coalesce(ticket_fault, CASE WHEN is_ticket AND NOT is_complete_ticket THEN 'null_key' END)]) AS reason,
           payload
    FROM ({{parsed_messages}})
) WHERE reason IS NOT NULL
