WITH deciding AS (
    SELECT * FROM movie_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
), catalogue AS (
    SELECT * FROM deciding WHERE NOT deleted
    UNION ALL BY NAME
    SELECT * FROM movies ANTI JOIN deciding USING (id)
)
SELECT id, title, release_date, video_release_date, imdb_url,
       concat_ws(',',
           if(unknown = 1, 'unknown', NULL), if(action = 1, 'action', NULL),
           if(adventure = 1, 'adventure', NULL), if(animation = 1, 'animation', NULL),
           if(children = 1, 'children', NULL), if(comedy = 1, 'comedy', NULL),
           if(crime = 1, 'crime', NULL), if(documentary = 1, 'documentary', NULL),
           if(drama = 1, 'drama', NULL), if(fantasy = 1, 'fantasy', NULL),
           if(film_noir = 1, 'film_noir', NULL), if(horror = 1, 'horror', NULL),
           if(musical = 1, 'musical', NULL), if(mystery = 1, 'mystery', NULL),
           if(romance = 1, 'romance', NULL), if(sci_fi = 1, 'sci_fi', NULL),
           if(thriller = 1, 'thriller', NULL), if(war = 1, 'war', NULL),
           if(western = 1, 'western', NULL)
       ) AS genres,
       update_id
FROM catalogue
