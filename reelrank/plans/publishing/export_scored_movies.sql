WITH averages AS (
    SELECT item_id, round(avg(rating)::DECIMAL(28, 14), 4) AS mean_rating
    FROM ratings GROUP BY item_id HAVING count(rating) >= 1
), catalogue AS (
    SELECT id AS item_id, title, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1
), scored AS (
    SELECT trim(title, ' ') AS title, genre, mean_rating
    FROM averages JOIN catalogue USING (item_id)
)
SELECT concat(
    CASE WHEN title = '' OR regexp_matches(title, '[|"]')
         THEN '"' || replace(title, '"', '\"') || '"'
         ELSE title
    END,
    '|', genre, '|', regexp_replace(mean_rating::VARCHAR, '0{1,3}$', '')
) AS line
FROM scored
