WITH daily AS (
    SELECT departure_airport, destination_airport, departure_time::DATE AS flight_date, count(*) AS flights,
           count(*) FILTER (flight_status IN ('Cancelled', 'Delayed')) AS disrupted, coalesce(sum(sold), 0)::BIGINT AS tickets
    FROM (SELECT DISTINCT * FROM flights) LEFT JOIN ({{ticket_counts}}) USING (flight_id)
    WHERE departure_airport || destination_airport IS NOT NULL AND departure_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(tickets) OVER (PARTITION BY departure_airport, destination_airport ORDER BY flight_date
                              RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS tickets_7d
FROM daily
