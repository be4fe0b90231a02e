WITH folders AS (
    SELECT folder,
           count(*) FILTER (file_name LIKE '%.csv') AS csv_files,
           coalesce(sum(len([
               line FOR line IN regexp_split_to_array(content, '\r\n|\r|\n')[2:] IF line <> ''
           ])) FILTER (file_name LIKE '%.csv'), 0)::BIGINT AS data_lines,
           bool_or(file_name = '_SUCCESS') AS finished
    FROM work_files GROUP BY folder
)
SELECT *, CASE WHEN csv_files = 0 THEN 'no_files'
               WHEN NOT finished THEN 'unfinished'
               WHEN data_lines = 0 THEN 'no_rows'
               ELSE 'ok'
          END AS status
FROM folders
