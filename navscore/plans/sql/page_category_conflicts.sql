SELECT page, list_sort(list(DISTINCT category_id)) AS categories, count(*) AS n_views
FROM views GROUP BY page HAVING count(DISTINCT category_id) >= 2
