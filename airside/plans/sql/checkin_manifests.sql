WITH person AS (
    SELECT *, {{real_dob}} AS born FROM people
    QUALIFY row_number() OVER (PARTITION BY passport_no, citizenship ORDER BY last_name, first_name, dob) = 1
)
SELECT ticket.*, person.passport_no IS NOT NULL AS known, first_name, last_name,
       CASE WHEN born <= departure_time::DATE
            THEN year(departure_time) - year(born) - (strftime(departure_time, '%m%d') < strftime(born, '%m%d'))::INTEGER
       END::INTEGER AS age
FROM ({{complete_tickets}}) ticket
JOIN (SELECT DISTINCT * FROM flights) USING (flight_id)
LEFT JOIN person USING (passport_no, citizenship)
