WITH averages AS (
    SELECT item_id, avg(rating) AS avg_rating, count(rating) AS count_rating
    FROM ratings GROUP BY item_id
), item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
)
SELECT min_reviews, genre, item_id, avg_rating, count_rating
FROM averages
JOIN item_genres USING (item_id)
JOIN (VALUES (0), (10), (25), (50), (100), (500)) AS thresholds (min_reviews)
    ON count_rating >= min_reviews
QUALIFY avg_rating IS NOT DISTINCT FROM max(avg_rating) OVER (PARTITION BY min_reviews, genre)
