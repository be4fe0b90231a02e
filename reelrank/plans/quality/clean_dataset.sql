WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), kept AS (
    SELECT * FROM (SELECT DISTINCT * FROM valid)
    WHERE user_id IN (SELECT id FROM users WHERE COLUMNS(*) IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
)
SELECT dense_rank() OVER (ORDER BY user_id) AS user_no,
       dense_rank() OVER (ORDER BY item_id) AS item_no,
       user_id, item_id, rating, timestamp
FROM kept
