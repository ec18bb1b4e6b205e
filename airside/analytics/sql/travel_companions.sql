WITH ticket AS ({{complete_tickets}})
SELECT a.passport_no AS passport_a, a.citizenship AS citizenship_a, b.passport_no AS passport_b,
       b.citizenship AS citizenship_b, count(DISTINCT a.flight_id) AS flights
FROM (SELECT *, unnest([seat_no::BIGINT - 1, seat_no::BIGINT + 1]) AS beside FROM ticket) a
JOIN ticket b ON a.flight_id = b.flight_id AND a.beside = b.seat_no
WHERE (a.passport_no, a.citizenship) < (b.passport_no, b.citizenship)
GROUP BY ALL HAVING count(DISTINCT a.flight_id) >= 2
