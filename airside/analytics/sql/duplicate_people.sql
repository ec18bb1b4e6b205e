-- DuckDB's levenshtein counts bytes, so each pair's code points are first given one byte each.
WITH named AS (
    SELECT DISTINCT citizenship, dob, passport_no,
           string_split(replace(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), 'ς', 'σ'), '') AS letters
    FROM people WHERE COLUMNS(*) <> ''
), pair AS (
    SELECT citizenship, a.passport_no AS passport_a, b.passport_no AS passport_b, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (citizenship, dob)
    WHERE a.passport_no < b.passport_no
)
SELECT citizenship, passport_a, passport_b,
       min(levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                       array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')))::INTEGER AS distance
FROM pair GROUP BY ALL HAVING distance <= 2
