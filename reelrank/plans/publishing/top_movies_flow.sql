WITH rating_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || chr(9), '("(?:\\.|[^"\\])*"|[^\t]*)\t', 1)
    ] AS fields
    FROM rating_lines
    WHERE trim(line, ' ' || chr(9)) <> ''
), movie_text AS (
    -- The pattern cuts the bytes, in hex, into ASCII runs, whole or cut-off UTF-8 sequences
    -- and stray bytes.
    SELECT array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(line),
            '(?:[0-7].)+|(?:C[2-F]|D.)[8-B].|(?:E0[AB]|ED[89]|E[1-CEF][8-B]).(?:[8-B].)?'
            || '|(?:F0[9AB]|F[123][8-B]|F48).(?:[8-B].){0,2}|..')
    ], '') AS line
    FROM movie_lines
), movie_fields AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || '|', '("(?:\\.|[^"\\])*"|[^\|]*)\|', 1)
    ] AS fields
    FROM movie_text
    WHERE trim(line, ' ' || chr(9)) <> ''
), averages AS (
    SELECT item_id, avg(rating) AS mean
    FROM (SELECT fields[2] AS item_id,
                 try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INT) AS rating
          FROM rating_fields)
    GROUP BY item_id HAVING count(rating) >= 50
), flags AS (
    SELECT fields[1] AS item_id, fields[2] AS title, unnest(fields[6:24]) AS flag, unnest([
        'unknown', 'action', 'adventure', 'animation', 'children', 'comedy', 'crime',
        'documentary', 'drama', 'fantasy', 'film_noir', 'horror', 'musical', 'mystery',
        'romance', 'sci_fi', 'thriller', 'war', 'western'
    ]) AS genre
    FROM movie_fields
), winners AS (
    SELECT trim(title, ' ') AS title, genre, round(mean::DECIMAL(28, 14), 4) AS mean_rating
    FROM averages JOIN flags USING (item_id)
    WHERE try_cast(regexp_extract(flag, '^[+-]?[0-9]+$') AS INT) = 1
    QUALIFY mean = max(mean) OVER (PARTITION BY genre)
)
SELECT true AS is_header, 'title|genre|avg_rating' AS line
UNION ALL
SELECT false, concat(
    CASE WHEN title = '' OR regexp_matches(title, '[|"]')
         THEN '"' || replace(title, '"', '\"') || '"'
         ELSE title
    END,
    '|', genre, '|', regexp_replace(mean_rating::VARCHAR, '0{1,3}$', '')
)
FROM winners
