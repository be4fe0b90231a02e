WITH titled_ids AS (
    SELECT DISTINCT id,
           regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS title_key
    FROM movies WHERE id IS NOT NULL
)
SELECT title_key, count(DISTINCT id) AS id_count, min(id) AS first_id,
       count(rating) AS count_rating, avg(rating) AS avg_rating
FROM titled_ids LEFT JOIN ratings ON item_id = id
WHERE title_key <> ''
GROUP BY title_key
HAVING id_count >= 2
