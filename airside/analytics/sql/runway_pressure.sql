WITH movement AS (
    SELECT unnest([departure_airport, destination_airport]) AS airport, unnest([departure_time, arrival_time]) AS moved_at
    FROM (SELECT DISTINCT * FROM flights) WHERE flight_status IS DISTINCT FROM 'Cancelled'
), period AS (
    SELECT *, count(*) OVER (PARTITION BY airport ORDER BY epoch_us(moved_at)
                             RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS busy
    FROM movement WHERE COLUMNS(*) IS NOT NULL
), capacity AS (
    SELECT iata_code AS airport, count(*)::INTEGER AS runway_count
    FROM airport_sites JOIN runways ON airport_ref = site_id GROUP BY ALL
)
SELECT airport, count(*) AS movements, max(busy) AS peak_movements, first(moved_at ORDER BY busy DESC, moved_at) AS peak_start,
       runway_count, max(busy) / runway_count AS peak_per_runway
FROM period LEFT JOIN capacity USING (airport)
GROUP BY airport, runway_count
