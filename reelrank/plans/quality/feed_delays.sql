SELECT received_at::DATE AS received_day,
       CASE WHEN waited IS NULL THEN 'undated'
            WHEN waited < -300 THEN 'early'
            WHEN waited <= 3600 THEN 'within_hour'
            WHEN waited <= 86400 THEN 'within_day'
            ELSE 'late'
       END AS delay,
       count(DISTINCT rating_id) AS ratings, count(*) - count(DISTINCT rating_id) AS redeliveries
FROM (SELECT *, floor(epoch(received_at))::HUGEINT - timestamp AS waited FROM rating_feed)
GROUP BY received_day, delay
