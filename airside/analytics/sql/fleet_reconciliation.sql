SELECT airline_name, airlines.airline_name IS NOT NULL AS listed, aircraft_count AS declared,
       count(aircraft_id) AS registered, count(aircraft_id) - aircraft_count AS difference,
       count(aircraft_id) FILTER (flying.aircraft_id IS NULL) AS idle,
       coalesce(sum(seats_qty) FILTER (seats_qty > 0), 0)::BIGINT AS seats,
       avg(DATE '2025-03-01' - manufactured_date) FILTER (manufactured_date <= '2025-03-01') / 365.25 AS mean_age_years
FROM aircraft
LEFT JOIN airplane_models USING (model_id)
LEFT JOIN (SELECT DISTINCT aircraft_id FROM flights) flying USING (aircraft_id)
FULL JOIN airlines USING (airline_name)
WHERE airline_name IS NOT NULL
GROUP BY 1, 2, 3
