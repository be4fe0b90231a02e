SELECT genre,
       count(*) FILTER (flag = 1) AS set_count,
       count(*) FILTER (flag = 0) AS unset_count,
       count(*) FILTER (flag IS NULL) AS missing_count,
       count(*) FILTER (flag NOT IN (0, 1)) AS invalid_count
FROM movies UNPIVOT INCLUDE NULLS (
    flag FOR genre IN (COLUMNS(* EXCLUDE (id, title, release_date, video_release_date, imdb_url)))
)
GROUP BY genre
