SELECT DISTINCT rating_id,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR timestamp IS NULL
                 OR rating NOT BETWEEN 1 AND 5 THEN 'invalid'
            WHEN timestamp < floor(epoch(received_at))::BIGINT - 86400 THEN 'late'
            WHEN timestamp > floor(epoch(received_at))::BIGINT + 300 THEN 'early'
            ELSE 'accepted'
       END AS route,
       user_id, item_id, rating
FROM rating_feed
