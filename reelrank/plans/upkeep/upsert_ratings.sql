SELECT user_id, item_id, rating, timestamp, origin
FROM (SELECT *, 'base' AS origin FROM ratings
      UNION ALL BY NAME
      SELECT *, 'feed' AS origin FROM rating_feed)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY timestamp DESC NULLS LAST, origin = 'feed' DESC, rating_id DESC, rating DESC
) = 1
