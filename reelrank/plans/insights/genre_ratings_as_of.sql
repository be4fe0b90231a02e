WITH item_genres AS (
    SELECT DISTINCT id AS item_id, genre
    FROM (UNPIVOT movies
          ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND id IS NOT NULL
), update_genres AS (
    SELECT DISTINCT update_id, genre
    FROM (UNPIVOT movie_updates
          ON COLUMNS(* EXCLUDE (update_id, changed_at, deleted,
                                id, title, release_date, video_release_date, imdb_url))
          INTO NAME genre VALUE flag)
    WHERE flag = 1 AND NOT deleted
), in_force AS (
    SELECT item_id, rating, received_at, update_id
    FROM rating_feed LEFT JOIN movie_updates ON id = item_id AND changed_at <= received_at
    WHERE item_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY changed_at DESC, update_id DESC) = 1
), by_genre AS (
    SELECT received_at, rating, genre
    FROM in_force LEFT JOIN update_genres USING (update_id) WHERE update_id IS NOT NULL
    UNION ALL
    SELECT received_at, rating, genre
    FROM in_force LEFT JOIN item_genres USING (item_id) WHERE update_id IS NULL
)
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
       coalesce(genre, '(none)') AS genre, count(*) AS count_rating, avg(rating) AS avg_rating
FROM by_genre
GROUP BY ALL
