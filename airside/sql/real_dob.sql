try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE)
