SELECT line_id,
       CASE WHEN try(decode(line)) IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS source_encoding,
       coalesce(
           try(decode(line)),
           array_to_string(
               [chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex(line), '..')], ''
           )
       ) AS line
FROM movie_lines
