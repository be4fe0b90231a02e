WITH files AS (
    SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name) AS file_no,
           regexp_split_to_array(
               regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n'
           ) AS lines
    FROM work_files
    WHERE file_name LIKE '%.csv' AND content <> ''
), file_lines AS (
    SELECT folder, file_no, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM files
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_no, place) AS line_no, line
FROM file_lines
WHERE file_no = 1 OR place > 1
