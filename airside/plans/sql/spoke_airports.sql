SELECT airport
FROM (SELECT departure_airport AS airport FROM flights UNION SELECT destination_airport FROM flights)
WHERE airport <> 'SYD'
