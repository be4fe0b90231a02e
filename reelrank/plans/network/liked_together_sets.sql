WITH RECURSIVE valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), likes AS (
    SELECT DISTINCT user_id, item_id FROM valid WHERE rating >= 4
), fans AS (
    SELECT user_id, [item_id] AS item_ids FROM likes
    UNION ALL
    SELECT user_id, list_append(item_ids, item_id)
    FROM fans JOIN likes USING (user_id)
    WHERE item_id > item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY item_ids, item_id) >= 20
)
SELECT item_ids, len(item_ids)::INT AS set_size, count(*) AS fan_count
FROM fans
WHERE len(item_ids) >= 2
GROUP BY item_ids
