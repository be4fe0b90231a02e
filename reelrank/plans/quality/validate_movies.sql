WITH checked AS (
    SELECT id, title, count(id) OVER (PARTITION BY id) AS id_rows,
           [*COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))] AS flags
    FROM movies
)
SELECT id, title, 'missing_id' AS problem FROM checked WHERE id IS NULL
UNION ALL SELECT id, title, 'repeated_id' FROM checked WHERE id_rows > 1
UNION ALL SELECT id, title, 'missing_title' FROM checked WHERE coalesce(trim(title, ' '), '') = ''
UNION ALL SELECT id, title, 'bad_flag' FROM checked
          WHERE len([flag FOR flag IN flags IF flag NOT IN (0, 1)]) > 0
UNION ALL SELECT id, title, 'no_genre' FROM checked
          WHERE len([flag FOR flag IN flags IF flag = 1]) = 0
