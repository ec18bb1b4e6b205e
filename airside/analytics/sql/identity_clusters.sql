WITH RECURSIVE record AS (
    SELECT *, [passport_no, citizenship] AS person FROM people WHERE passport_no || citizenship IS NOT NULL
), trait AS (
    SELECT person, [passport_no] AS trait FROM record WHERE passport_no <> ''
    UNION
    SELECT person, [replace(lower(trim(name, ' ')), 'ς', 'σ') FOR name IN [first_name, last_name]] || [dob] FROM record
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND dob <> ''
), reach AS (
    SELECT DISTINCT person, person AS other FROM record
    UNION
    SELECT reach.person, b.person FROM reach JOIN trait a ON a.person = reach.other JOIN trait b ON a.trait = b.trait
)
SELECT person[1] AS passport_no, person[2] AS citizenship, min(other)[1] AS cluster_passport,
       min(other)[2] AS cluster_citizenship, count(*) AS cluster_size
FROM reach GROUP BY person
