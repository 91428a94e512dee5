SELECT DISTINCT page, category_id, page || ';' || CAST(category_id AS VARCHAR) AS line FROM views
