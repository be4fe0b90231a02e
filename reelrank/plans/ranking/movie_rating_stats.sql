SELECT item_id, count(rating) AS count_rating,
       round(avg(rating)::DECIMAL(28, 14), 4)::DOUBLE AS avg_rating,
       count(rating) >= 50 AS qualifies
FROM ratings
WHERE item_id IS NOT NULL
GROUP BY item_id
