WITH catalogue AS (
    SELECT id AS item_id, title, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1
), averages AS (
    SELECT item_id, avg(rating) AS mean, count(rating) AS count_rating
    FROM (SELECT DISTINCT * FROM rating_feed) GROUP BY item_id HAVING count(rating) >= 50
)
SELECT genre, item_id, title, round(mean::DECIMAL(28, 14), 4)::DOUBLE AS avg_rating, count_rating
FROM averages JOIN catalogue USING (item_id)
QUALIFY mean = max(mean) OVER (PARTITION BY genre)
