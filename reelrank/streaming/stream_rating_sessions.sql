WITH timely AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE timestamp BETWEEN floor(epoch(received_at))::BIGINT - 86400
                        AND floor(epoch(received_at))::BIGINT + 300
), gaps AS (
    SELECT user_id, rating, timestamp,
           timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS gap
    FROM timely
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY timestamp) AS sitting
    FROM gaps
)
SELECT user_id, make_timestamp(min(timestamp) * 1000000) AS first_at,
       make_timestamp(max(timestamp) * 1000000) AS last_at,
       count(*) AS count_rating, avg(rating) AS avg_rating
FROM numbered
GROUP BY user_id, sitting
