-- Each large airport once per site with its code, with that site's runways.
SELECT iata_code, nullif(airport_name, '') AS airport_name, nullif(iso_country, '') AS country, runway_count
FROM ({{large_airports}})
LEFT JOIN airport_sites USING (iata_code)
LEFT JOIN (SELECT airport_ref AS site_id, count(*)::INTEGER AS runway_count FROM runways GROUP BY ALL) USING (site_id)
