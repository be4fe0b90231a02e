WITH averages AS (
    SELECT item_id, avg(rating) AS mean, count(rating) AS count_rating
    FROM ratings GROUP BY item_id HAVING count(rating) >= 50
), catalogue AS (
    SELECT id AS item_id, title, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1
)
SELECT genre, (dense_rank() OVER (PARTITION BY genre ORDER BY mean DESC))::INT AS genre_rank,
       item_id, title, mean AS avg_rating, count_rating
FROM averages JOIN catalogue USING (item_id)
