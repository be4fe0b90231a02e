WITH RECURSIVE valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), likes AS (
    SELECT DISTINCT user_id, item_id FROM valid WHERE rating >= 4
), scores AS (
    SELECT item_id, count(*) AS fan_count, 1 / count(*) OVER () AS score, 0 AS pass
    FROM likes GROUP BY item_id
    UNION ALL
    SELECT item_id, fan_count, 0.15 / count(*) OVER () + 0.85 * sum(passed_on), pass + 1
    FROM (SELECT *, avg(score / fan_count) OVER (PARTITION BY user_id) AS passed_on
          FROM likes JOIN scores USING (item_id)
          WHERE pass < 10)
    GROUP BY item_id, fan_count, pass
)
SELECT item_id, fan_count, score FROM scores WHERE pass = 10
