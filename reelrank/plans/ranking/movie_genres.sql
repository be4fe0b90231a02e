SELECT id, title, genre
FROM (UNPIVOT movies
      ON COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url))
      INTO NAME genre VALUE flag)
WHERE flag = 1
