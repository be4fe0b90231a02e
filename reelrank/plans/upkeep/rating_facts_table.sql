WITH raters AS (
    SELECT id,
        if(count(DISTINCT age) = 1, min(age), NULL) AS age,
        if(count(DISTINCT gender) = 1, min(gender), NULL) AS gender,
        if(count(DISTINCT occupation) = 1, min(occupation), NULL) AS occupation,
        if(count(DISTINCT zip_code) = 1, min(zip_code), NULL) AS zip_code
    FROM users GROUP BY id
), catalogue AS (
    SELECT id,
        if(count(DISTINCT title) = 1, min(title), NULL) AS title,
        if(count(DISTINCT release_date) = 1, min(release_date), NULL) AS release_date,
        concat_ws(',',
            max(if(unknown = 1, 'unknown', NULL)), max(if(action = 1, 'action', NULL)),
            max(if(adventure = 1, 'adventure', NULL)), max(if(animation = 1, 'animation', NULL)),
            max(if(children = 1, 'children', NULL)), max(if(comedy = 1, 'comedy', NULL)),
            max(if(crime = 1, 'crime', NULL)), max(if(documentary = 1, 'documentary', NULL)),
            max(if(drama = 1, 'drama', NULL)), max(if(fantasy = 1, 'fantasy', NULL)),
            max(if(film_noir = 1, 'film_noir', NULL)), max(if(horror = 1, 'horror', NULL)),
            max(if(musical = 1, 'musical', NULL)), max(if(mystery = 1, 'mystery', NULL)),
            max(if(romance = 1, 'romance', NULL)), max(if(sci_fi = 1, 'sci_fi', NULL)),
            max(if(thriller = 1, 'thriller', NULL)), max(if(war = 1, 'war', NULL)),
            max(if(western = 1, 'western', NULL))
        ) AS genres
    FROM movies GROUP BY id
)
SELECT user_id, item_id, rating,
    CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(timestamp * 1000000) END AS rated_at,
    raters.id IS NOT NULL AS known_user, age, gender, occupation, zip_code,
    catalogue.id IS NOT NULL AS known_movie, title, release_date, coalesce(genres, '') AS genres
FROM ratings
LEFT JOIN raters ON raters.id = user_id
LEFT JOIN catalogue ON catalogue.id = item_id
