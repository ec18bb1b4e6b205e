SELECT requested_passport, passport_no IS NOT NULL AS found, first_name, last_name, {{real_dob}} AS dob, citizenship
FROM (SELECT DISTINCT passport_no AS requested_passport FROM tickets WHERE passport_no IS NOT NULL)
LEFT JOIN people ON lower(rtrim(passport_no, ' ')) = lower(rtrim(requested_passport, ' '))
QUALIFY row_number() OVER (PARTITION BY requested_passport ORDER BY citizenship, last_name, first_name, people.dob) = 1
