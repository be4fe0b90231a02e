WITH rating_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || chr(9), '("(?:\\.|[^"\\])*"|[^\t]*)\t', 1)
    ] AS fields
    FROM rating_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
), typed AS (
    SELECT *, try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS rating,
              try_cast(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS BIGINT) AS seconds
    FROM rating_fields
)
SELECT line_id, delivery_id,
       CASE WHEN len(fields) <> 4 THEN 'field_count'
            WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_id'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'off_scale'
            WHEN seconds IS NULL THEN 'bad_timestamp'
       END AS reason,
       line
FROM typed
WHERE reason IS NOT NULL
