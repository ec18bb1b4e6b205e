SELECT flight_id, count(kept) AS stored_before, count(*) FILTER (kept AND offered) AS skipped,
       count(*) FILTER (kept IS NULL) AS inserted, count(*) AS stored_after
FROM (SELECT *, true AS kept FROM ({{complete_tickets}}))
FULL JOIN (
    SELECT DISTINCT passport_no, citizenship, seat_no, flight_id, true AS offered
    FROM ({{parsed_messages}}) WHERE is_complete_ticket
) USING (passport_no, citizenship, seat_no, flight_id)
GROUP BY ALL
