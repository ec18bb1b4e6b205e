SELECT flight_id, count(*) AS sold FROM (SELECT DISTINCT * FROM tickets) GROUP BY ALL
