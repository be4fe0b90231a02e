WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), placed AS (
    SELECT genre, item_id, count(rating) AS n, sum(rating) AS total, total / n AS mean,
           var_samp(rating) AS spread,
           row_number() OVER (PARTITION BY genre ORDER BY total / n DESC, item_id) AS place
    FROM ratings JOIN item_genres USING (item_id)
    GROUP BY genre, item_id HAVING n >= 50
)
SELECT a.genre, a.item_id, a.mean AS avg_rating, b.item_id AS runner_up_id,
       a.mean - b.mean AS margin, sqrt(a.spread / a.n + b.spread / b.n) AS standard_error,
       CASE WHEN b.mean > 1 THEN (a.total * b.n - b.total * a.n) // (b.total - b.n) + 1
       END::BIGINT AS ratings_to_overturn
FROM placed a LEFT JOIN placed b ON a.genre = b.genre AND b.place = 2
WHERE a.place = 1
