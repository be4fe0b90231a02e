WITH rating_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || chr(9), '("(?:\\.|[^"\\])*"|[^\t]*)\t', 1)
    ] AS fields
    FROM rating_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
), typed AS (
    SELECT fields[1] AS user_id, fields[2] AS item_id,
           try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS rating,
           try_cast(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS BIGINT) AS seconds
    FROM rating_fields
)
SELECT user_id, item_id, rating,
       CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds * 1000000)
       END AS timestamp
FROM typed
