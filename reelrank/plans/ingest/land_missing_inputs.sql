WITH source_files AS (
    SELECT delivery_id, file_name, count(*) AS line_count, sum(size + 1)::BIGINT AS source_bytes
    FROM (SELECT delivery_id, 'u.data' AS file_name, strlen(line) AS size FROM rating_lines
          UNION ALL SELECT delivery_id, 'u.item', octet_length(line) FROM movie_lines
          UNION ALL SELECT delivery_id, 'u.user', strlen(line) FROM user_lines)
    GROUP BY ALL
)
SELECT delivery_id, file_name, 'copied' AS outcome, line_count, source_bytes AS size_bytes
FROM source_files ANTI JOIN store_objects USING (delivery_id, file_name)
UNION ALL
SELECT delivery_id, file_name, 'skipped', NULL, NULL
FROM source_files SEMI JOIN store_objects USING (delivery_id, file_name)
