WITH rating_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || chr(9), '("(?:\\.|[^"\\])*"|[^\t]*)\t', 1)
    ] AS fields
    FROM rating_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
), typed AS (
    SELECT delivery_id, fields[2] AS item_id,
           try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS rating
    FROM rating_fields
)
SELECT delivery_id, count(*) AS row_count, count(DISTINCT item_id) AS item_count,
       count(rating) AS count_rating, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM typed
GROUP BY delivery_id
