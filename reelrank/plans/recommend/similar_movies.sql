WITH valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), best AS (
    SELECT user_id, item_id, max(rating) AS value,
           sqrt(sum(max(rating) * max(rating)) OVER (PARTITION BY item_id)) AS norm
    FROM valid GROUP BY user_id, item_id
), pairs AS (
    SELECT a.item_id, b.item_id AS similar_id,
           sum(a.value * b.value) / (a.norm * b.norm) AS similarity, count(*) AS common_raters
    FROM best a JOIN best b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.norm, b.norm
    HAVING count(*) >= 5
)
SELECT item_id,
       (row_number() OVER (
           PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_id
       ))::INT AS position,
       similar_id, similarity, common_raters
FROM pairs
QUALIFY position <= 10
