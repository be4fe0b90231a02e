WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), segments AS (
    SELECT id AS user_id, 'gender' AS dimension, gender AS segment FROM users
    UNION SELECT id, 'occupation', occupation FROM users
    UNION SELECT id, 'age', (age // 10 * 10)::VARCHAR FROM users WHERE age BETWEEN 1 AND 120
), averages AS (
    SELECT dimension, segment, item_id, avg(rating) AS avg_rating, count(rating) AS count_rating
    FROM ratings JOIN segments USING (user_id)
    WHERE segment IS NOT NULL
    GROUP BY ALL HAVING count(rating) >= 50
)
SELECT dimension, segment, genre, item_id, avg_rating, count_rating
FROM averages JOIN item_genres USING (item_id)
QUALIFY avg_rating = max(avg_rating) OVER (PARTITION BY dimension, segment, genre)
