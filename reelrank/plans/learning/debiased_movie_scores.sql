WITH RECURSIVE valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), pairs AS (
    SELECT user_id, item_id, avg(rating) AS value, avg(avg(rating)) OVER () AS overall
    FROM valid GROUP BY user_id, item_id
), offsets AS (
    SELECT item_id, sum(value - overall) / (count(*) + 10) AS item_offset, 1 AS pass
    FROM pairs GROUP BY item_id
    UNION ALL
    SELECT item_id, sum(value - overall - user_offset) / (count(*) + 10), pass + 1
    FROM (SELECT *, sum(value - overall - item_offset) OVER by_user
                    / (count(*) OVER by_user + 10) AS user_offset
          FROM pairs JOIN offsets USING (item_id)
          WHERE pass < 10
          WINDOW by_user AS (PARTITION BY user_id))
    GROUP BY item_id, pass
)
SELECT item_id, count(*) AS rater_count, avg(value) AS avg_rating,
       min(overall) + item_offset AS score
FROM pairs JOIN offsets USING (item_id)
WHERE pass = 10
GROUP BY item_id, item_offset
