SELECT destination_airport, citizenship, count(*) AS arrivals, count(*) FILTER (born > '2007-03-01') AS minors,
       count(*) FILTER (born <= '1960-03-01') AS seniors, count(*) FILTER (born IS NULL) AS age_unknown,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_airport) AS share
FROM ({{trips}})
JOIN (SELECT DISTINCT * FROM flights) USING (flight_id)
LEFT JOIN (SELECT passport_no, citizenship, min({{real_dob}}) AS born FROM people GROUP BY ALL) USING (passport_no, citizenship)
WHERE flight_status IS DISTINCT FROM 'Cancelled' AND destination_airport IS NOT NULL
GROUP BY destination_airport, citizenship
