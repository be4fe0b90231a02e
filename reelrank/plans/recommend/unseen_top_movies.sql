WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), averages AS (
    SELECT item_id, avg(rating) AS mean, count(rating) AS count_rating
    FROM ratings GROUP BY item_id HAVING count(rating) >= 50
), rated AS (
    SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL
), favourites AS (
    SELECT user_id, genre FROM rated JOIN item_genres USING (item_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
), offered AS (
    SELECT * FROM favourites JOIN item_genres USING (genre) JOIN averages USING (item_id)
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY mean DESC, item_id))::INT AS position,
       genre, item_id, mean AS avg_rating
FROM offered ANTI JOIN rated USING (user_id, item_id)
QUALIFY position <= 3
