WITH movie_text AS (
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
), typed AS (
    SELECT fields,
           [try_cast(regexp_extract(flag, '^[+-]?[0-9]+$') AS INT)
            FOR flag IN fields[6:24]] AS flags
    FROM movie_fields
)
SELECT fields[1] AS id, fields[2] AS title, fields[3] AS release_date,
       fields[4] AS video_release_date, fields[5] AS imdb_url,
       flags[1] AS unknown, flags[2] AS action, flags[3] AS adventure, flags[4] AS animation,
       flags[5] AS children, flags[6] AS comedy, flags[7] AS crime, flags[8] AS documentary,
       flags[9] AS drama, flags[10] AS fantasy, flags[11] AS film_noir, flags[12] AS horror,
       flags[13] AS musical, flags[14] AS mystery, flags[15] AS romance, flags[16] AS sci_fi,
       flags[17] AS thriller, flags[18] AS war, flags[19] AS western
FROM typed
