WITH base AS (
    SELECT item_id, count(rating) AS counted, sum(rating) AS summed FROM ratings GROUP BY item_id
)
SELECT item_id, coalesce(counted, 0) AS base_count, rating_id, received_at AS reached_at,
       (coalesce(summed, 0) + sum(rating) OVER so_far) / 50 AS avg_rating
FROM (SELECT DISTINCT * FROM rating_feed) LEFT JOIN base USING (item_id)
WHERE item_id IS NOT NULL AND rating IS NOT NULL
WINDOW so_far AS (PARTITION BY item_id ORDER BY received_at, rating_id)
QUALIFY base_count + count(*) OVER so_far = 50
