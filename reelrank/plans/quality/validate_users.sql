SELECT id, 'missing_field' AS problem FROM users
WHERE id IS NULL OR age IS NULL OR gender IS NULL OR occupation IS NULL OR zip_code IS NULL
UNION ALL SELECT id, 'repeated_id' FROM users QUALIFY count(id) OVER (PARTITION BY id) > 1
UNION ALL SELECT id, 'bad_age' FROM users WHERE age NOT BETWEEN 1 AND 120
UNION ALL SELECT id, 'unlisted_gender' FROM users WHERE gender NOT IN ('M', 'F')
UNION ALL SELECT id, 'unlisted_occupation' FROM users
          WHERE occupation IS NOT NULL AND occupation NOT IN (SELECT occupation FROM occupations)
UNION ALL SELECT id, 'bad_zip' FROM users WHERE length(zip_code) <> 5
