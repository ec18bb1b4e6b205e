SELECT * FROM airport_codes WHERE airport_type = 'large_airport' AND iata_code NOT IN ('', '0')
