WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), profiles AS (
    SELECT id AS user_id, min(gender) AS gender, min(occupation) AS occupation
    FROM users GROUP BY id
), by_genre AS (
    SELECT genre, user_id, rating,
           coalesce(gender, '(none)') AS own_gender,
           coalesce(occupation, '(none)') AS own_occupation
    FROM ratings JOIN item_genres USING (item_id) LEFT JOIN profiles USING (user_id)
    WHERE rating IS NOT NULL
)
SELECT genre,
       ['both', 'gender', 'occupation', 'total'][grouping(own_gender, own_occupation) + 1] AS level,
       coalesce(own_gender, '(all)') AS gender, coalesce(own_occupation, '(all)') AS occupation,
       count(*) AS count_rating, avg(rating) AS avg_rating, count(DISTINCT user_id) AS rater_count
FROM by_genre
GROUP BY genre, CUBE (own_gender, own_occupation)
