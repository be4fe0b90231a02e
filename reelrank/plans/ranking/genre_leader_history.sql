WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), dated AS (
    SELECT *, make_timestamp(timestamp * 1000000) AS rated_at
    FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
), months AS (
    SELECT DISTINCT strftime(rated_at, '%Y-%m') AS as_of_month FROM dated
), standings AS (
    SELECT as_of_month, item_id, avg(rating) AS avg_rating, count(*) AS count_rating
    FROM dated JOIN months ON strftime(rated_at, '%Y-%m') <= as_of_month
    GROUP BY ALL HAVING count(*) >= 50
)
SELECT as_of_month, genre, item_id, avg_rating, count_rating
FROM standings JOIN item_genres USING (item_id)
QUALIFY avg_rating = max(avg_rating) OVER (PARTITION BY as_of_month, genre)
