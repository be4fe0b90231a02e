SELECT count(*) AS row_count, count(rating) AS rating_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
       count(DISTINCT (user_id, item_id))
           FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS pair_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS copy_count,
       min(timestamp) AS first_second, max(timestamp) AS last_second
FROM ratings
