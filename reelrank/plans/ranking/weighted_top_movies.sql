WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), by_genre AS (
    SELECT genre, item_id, rating, avg(rating) OVER (PARTITION BY genre) AS prior
    FROM ratings JOIN item_genres USING (item_id)
    WHERE rating IS NOT NULL
), scored AS (
    SELECT genre, item_id, (sum(rating) + 50 * prior) / (count(*) + 50) AS score,
           count(*) AS count_rating
    FROM by_genre GROUP BY genre, item_id, prior
)
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY score DESC, item_id))::INT AS position,
       item_id, score, count_rating
FROM scored
QUALIFY position <= 10
