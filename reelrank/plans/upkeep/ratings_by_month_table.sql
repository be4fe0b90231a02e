SELECT CASE WHEN timestamp BETWEEN 0 AND 253402300799
            THEN strftime(make_timestamp(timestamp * 1000000), '%Y-%m')
            ELSE 'undated'
       END AS rating_month,
       count(*) AS row_count, count(DISTINCT item_id) AS item_count,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM ratings
GROUP BY rating_month
