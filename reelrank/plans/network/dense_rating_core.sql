WITH RECURSIVE valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), peeled AS (
    SELECT DISTINCT user_id, item_id, 0 AS pass FROM valid
    UNION ALL
    SELECT user_id, item_id, pass + 1
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 10
                    AND count(*) OVER (PARTITION BY item_id) >= 10 AS is_kept
          FROM peeled)
    QUALIFY is_kept AND NOT bool_and(is_kept) OVER ()
), last_pass AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_links,
              count(*) OVER (PARTITION BY item_id) AS item_links
    FROM peeled WHERE pass = (SELECT max(pass) FROM peeled)
    QUALIFY user_links >= 10 AND item_links >= 10
)
SELECT 'user' AS kind, user_id AS id, user_links AS link_count FROM last_pass
UNION
SELECT 'movie', item_id, item_links FROM last_pass
