WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_id, genre, count(*) AS count_rating, avg(rating) AS avg_rating,
       count(*) / user_total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS user_total FROM valid)
JOIN item_genres USING (item_id)
GROUP BY user_id, genre, user_total
