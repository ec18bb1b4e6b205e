WITH labelled AS (
    SELECT coalesce(sold, 0) AS sold, seats_qty,
           unnest(['status', 'route', 'airline', 'day', 'all']) AS dimension,
           unnest([lower(trim(flight_status, ' ')), departure_airport || '-' || destination_airport, airline_name,
                   strftime(departure_time, '%Y-%m-%d'), 'all']) AS label
    FROM ({{equipped_flights}}) LEFT JOIN ({{ticket_counts}}) USING (flight_id)
)
SELECT dimension, label, count(*) AS flights, sum(sold)::BIGINT AS tickets,
       coalesce(sum(seats_qty) FILTER (seats_qty > 0), 0)::BIGINT AS seats,
       sum(sold) FILTER (seats_qty > 0) / nullif(seats, 0) AS load_factor
FROM labelled GROUP BY dimension, label
