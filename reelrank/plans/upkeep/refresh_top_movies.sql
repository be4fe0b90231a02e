WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), all_ratings AS (
    SELECT item_id, rating, true AS is_old FROM ratings
    UNION ALL
    SELECT item_id, rating, false FROM (SELECT DISTINCT * FROM rating_feed)
), averages AS (
    SELECT item_id,
           avg(rating) FILTER (is_old) AS old_avg,
           count(rating) FILTER (is_old) >= 50 AS was_ranked,
           avg(rating) AS new_avg, count(rating) >= 50 AS is_ranked
    FROM all_ratings GROUP BY item_id
), judged AS (
    SELECT *,
           was_ranked AND old_avg = max(old_avg) FILTER (was_ranked) OVER by_genre AS won,
           is_ranked AND new_avg = max(new_avg) FILTER (is_ranked) OVER by_genre AS wins
    FROM averages JOIN item_genres USING (item_id)
    WINDOW by_genre AS (PARTITION BY genre)
)
SELECT genre, item_id,
       CASE WHEN won AND wins THEN 'kept' WHEN wins THEN 'entered' ELSE 'left' END AS change,
       old_avg, new_avg
FROM judged
WHERE won OR wins
