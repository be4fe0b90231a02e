WITH RECURSIVE valid AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
), labels (item_id, component) USING KEY (item_id) AS (
    SELECT DISTINCT item_id, item_id FROM valid
    UNION ALL
    SELECT item_id, min(lowest)
    FROM (SELECT user_id, min(component) AS lowest
          FROM valid JOIN labels USING (item_id) GROUP BY ALL)
    JOIN valid USING (user_id)
    JOIN recurring.labels AS known USING (item_id)
    GROUP BY item_id, known.component
    HAVING min(lowest) < known.component
), sizes AS (
    SELECT component, count(DISTINCT item_id) AS movie_count, count(DISTINCT user_id) AS user_count
    FROM valid JOIN labels USING (item_id) GROUP BY component
)
SELECT item_id, component, movie_count, user_count FROM labels JOIN sizes USING (component)
