WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT a.item_id) AS movie_count,
       count(rating) AS count_rating, avg(rating) AS avg_rating
FROM item_genres a
JOIN item_genres b ON a.item_id = b.item_id AND a.genre < b.genre
LEFT JOIN ratings ON ratings.item_id = a.item_id
GROUP BY ALL
