WITH effective AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
)
SELECT row_number() OVER edits AS version, changed_at AS valid_from,
       lead(changed_at) OVER edits AS valid_to, * EXCLUDE (update_id, changed_at, deleted)
FROM effective
WINDOW edits AS (PARTITION BY id ORDER BY changed_at)
QUALIFY NOT deleted
UNION ALL
SELECT 0, NULL, (SELECT min(changed_at) FROM effective WHERE effective.id = movies.id), *
FROM movies
