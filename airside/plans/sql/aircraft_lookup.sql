SELECT requested_id, aircraft_id IS NOT NULL AS found, aircraft.*
FROM (SELECT DISTINCT aircraft_id AS requested_id FROM flights WHERE aircraft_id IS NOT NULL)
LEFT JOIN aircraft ON lower(rtrim(aircraft_id, ' ')) = lower(rtrim(requested_id, ' '))
QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY aircraft_id) = 1
