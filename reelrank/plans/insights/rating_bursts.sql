WITH dated AS (
    SELECT *, make_timestamp(timestamp * 1000000) AS rated_at
    FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
), busy_days AS (
    SELECT item_id, rated_at::DATE AS rating_day, count(*) AS day_count, avg(rating) AS day_avg
    FROM dated GROUP BY ALL HAVING count(*) >= 15
)
SELECT item_id, rating_day, day_count,
       count(*) FILTER (rating_day - rated_at::DATE BETWEEN 1 AND 28) AS prior_count,
       day_avg, avg(rating) FILTER (rated_at::DATE <> rating_day) AS other_avg
FROM busy_days JOIN dated USING (item_id)
GROUP BY item_id, rating_day, day_count, day_avg
HAVING day_count > prior_count
