WITH marked AS (
    SELECT item_id, rating, row_number() OVER (
               PARTITION BY user_id, item_id ORDER BY timestamp DESC NULLS LAST, rating_id DESC
           ) = 1 AS is_current
    FROM (SELECT DISTINCT * FROM rating_feed)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT item_id, count(*) FILTER (is_current) AS rater_count,
       avg(rating) FILTER (is_current) AS avg_rating,
       count(*) FILTER (NOT is_current) AS replaced_count
FROM marked
GROUP BY item_id
