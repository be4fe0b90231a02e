WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), likes AS (
    SELECT DISTINCT user_id, item_id FROM valid WHERE rating >= 4
), neighbours AS (
    SELECT a.item_id AS liked_id, b.item_id, count(*) AS weight
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING weight >= 3
    QUALIFY row_number() OVER (PARTITION BY a.item_id ORDER BY weight DESC, b.item_id) <= 20
), scores AS (
    SELECT user_id, neighbours.item_id, sum(weight)::BIGINT AS score
    FROM likes JOIN neighbours ON liked_id = likes.item_id GROUP BY ALL
)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INT AS position,
       item_id, score
FROM scores ANTI JOIN valid USING (user_id, item_id)
QUALIFY position <= 5
