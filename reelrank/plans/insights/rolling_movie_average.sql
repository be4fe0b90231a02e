WITH dated AS (
    SELECT *, make_timestamp(timestamp * 1000000) AS rated_at
    FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
)
SELECT DISTINCT item_id, rating_day,
       count(*) OVER (PARTITION BY item_id, rating_day) AS day_count,
       count(*) OVER recent AS count_30d, avg(rating) OVER recent AS avg_30d,
       avg(rating) OVER (PARTITION BY item_id ORDER BY rating_day) AS avg_to_date
FROM (SELECT item_id, rating, rated_at::DATE AS rating_day FROM dated)
WINDOW recent AS (
    PARTITION BY item_id ORDER BY rating_day
    RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW
)
