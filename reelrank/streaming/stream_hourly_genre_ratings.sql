WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), timely AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE timestamp BETWEEN floor(epoch(received_at))::BIGINT - 86400
                        AND floor(epoch(received_at))::BIGINT + 300
)
SELECT date_trunc('hour', make_timestamp(timestamp * 1000000)) AS hour_start, genre,
       count(*) AS count_rating, avg(rating) AS avg_rating
FROM timely JOIN item_genres USING (item_id)
WHERE rating IS NOT NULL
GROUP BY ALL
