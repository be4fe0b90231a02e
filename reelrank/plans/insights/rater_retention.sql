WITH active AS (
    SELECT DISTINCT user_id, date_trunc('month', make_timestamp(timestamp * 1000000)) AS month
    FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5
        AND timestamp BETWEEN 0 AND 253402300799
), members AS (
    SELECT user_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY user_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INTEGER AS months_later,
    cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
FROM active JOIN members USING (user_id)
GROUP BY cohort, month, cohort_size
