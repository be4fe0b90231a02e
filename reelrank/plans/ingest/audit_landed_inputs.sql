WITH source_files AS (
    SELECT delivery_id, file_name, count(*) AS line_count, sum(size + 1)::BIGINT AS source_bytes
    FROM (SELECT delivery_id, 'u.data' AS file_name, strlen(line) AS size FROM rating_lines
          UNION ALL SELECT delivery_id, 'u.item', octet_length(line) FROM movie_lines
          UNION ALL SELECT delivery_id, 'u.user', strlen(line) FROM user_lines)
    GROUP BY ALL
)
SELECT delivery_id, file_name, source_bytes, size_bytes AS stored_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing'
            WHEN source_bytes IS NULL THEN 'unexpected'
            WHEN source_bytes <> size_bytes THEN 'size_differs'
            ELSE 'ok'
       END AS status
FROM source_files FULL JOIN store_objects USING (delivery_id, file_name)
