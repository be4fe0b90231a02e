WITH user_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || '|', '("(?:\\.|[^"\\])*"|[^\|]*)\|', 1)
    ] AS fields
    FROM user_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
)
SELECT fields[1] AS id, try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS INT) AS age,
       fields[3] AS gender, fields[4] AS occupation, fields[5] AS zip_code
FROM user_fields
