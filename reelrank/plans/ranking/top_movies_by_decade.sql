WITH averages AS (
    SELECT item_id, avg(rating) AS mean, count(rating) AS count_rating
    FROM ratings GROUP BY item_id HAVING count(rating) >= 50
), releases AS (
    SELECT DISTINCT id AS item_id, genre,
           coalesce(CASE WHEN release_date SIMILAR TO '[0-9]{1,2}-[A-Za-z]{3}-[1-9][0-9]{3}'
                         THEN year(try_strptime(release_date, '%d-%b-%Y')) // 10 * 10
                    END, -1)::INT AS decade
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1
)
SELECT decade, genre, item_id, mean AS avg_rating, count_rating
FROM averages JOIN releases USING (item_id)
QUALIFY mean = max(mean) OVER (PARTITION BY decade, genre)
