SELECT flight_id, seat_no, count(*) AS holders, min(passport_no) AS keeper_passport,
       first(citizenship ORDER BY passport_no, citizenship) AS keeper_citizenship
FROM ({{complete_tickets}}) GROUP BY ALL HAVING holders > 1
