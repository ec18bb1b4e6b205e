-- Each flight once, with its aircraft's airline and seats.
SELECT DISTINCT flights.*, airline_name, seats_qty
FROM flights LEFT JOIN aircraft USING (aircraft_id) LEFT JOIN airplane_models USING (model_id)
