SELECT DISTINCT flight_id,
       strftime(departure_time, '%Y-%m-%d') AS day_text,
       strftime(departure_time, '%Y-%m-%d %H:%M') AS minute_text,
       strftime(departure_time, '%Y-%m-%d %H:%M:%S') AS second_text,
       strftime(departure_time, '%Y-%m-%dT%H:%M:%S.%f') AS iso_text,
       strftime(departure_time, '%B %-d, %Y') AS long_text,
       date_trunc('minute', departure_time) AS wire_time
FROM flights
