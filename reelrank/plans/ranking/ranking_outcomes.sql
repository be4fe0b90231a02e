WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), totals AS (
    SELECT item_id, count(rating) AS count_rating, sum(rating) / count(rating) AS avg_rating
    FROM (SELECT item_id, rating FROM ratings UNION ALL SELECT id, NULL FROM movies)
    WHERE item_id IS NOT NULL GROUP BY item_id
), winners AS (
    SELECT item_id FROM totals JOIN item_genres USING (item_id)
    WHERE count_rating >= 50
    QUALIFY avg_rating = max(avg_rating) OVER (PARTITION BY genre)
)
SELECT item_id,
       CASE WHEN item_id NOT IN (SELECT id FROM movies WHERE id IS NOT NULL) THEN 'not_catalogued'
            WHEN item_id NOT IN (SELECT item_id FROM item_genres) THEN 'no_genre'
            WHEN count_rating < 50 THEN 'too_few_ratings'
            WHEN item_id NOT IN (SELECT item_id FROM winners) THEN 'outranked'
            ELSE 'winner'
       END AS outcome,
       count_rating, avg_rating
FROM totals
