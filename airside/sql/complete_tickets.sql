SELECT DISTINCT * FROM tickets WHERE COLUMNS(*) IS NOT NULL
