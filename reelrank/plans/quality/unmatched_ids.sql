SELECT 'unknown_movie' AS kind, item_id AS id, count(*) AS row_count
FROM ratings ANTI JOIN movies ON item_id = movies.id WHERE item_id IS NOT NULL GROUP BY item_id
UNION ALL
SELECT 'unknown_user', user_id, count(*)
FROM ratings ANTI JOIN users ON user_id = users.id WHERE user_id IS NOT NULL GROUP BY user_id
UNION ALL
SELECT 'unrated_movie', id, count(*)
FROM movies ANTI JOIN ratings ON item_id = id WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'inactive_user', id, count(*)
FROM users ANTI JOIN ratings ON user_id = id WHERE id IS NOT NULL GROUP BY id
