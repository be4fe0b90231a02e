WITH timely AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE timestamp BETWEEN floor(epoch(received_at))::BIGINT - 86400
                        AND floor(epoch(received_at))::BIGINT + 300
), windowed AS (
    SELECT item_id, rating,
           date_trunc('day', make_timestamp(timestamp * 1000000))
               - to_days(unnest(range(7))) AS window_start
    FROM timely
    WHERE item_id IS NOT NULL AND rating IS NOT NULL
)
SELECT window_start,
       (row_number() OVER (
           PARTITION BY window_start ORDER BY count(*) DESC, item_id
       ))::INT AS position,
       item_id, count(*) AS count_rating, avg(rating) AS avg_rating
FROM windowed
GROUP BY window_start, item_id
QUALIFY position <= 10
