SELECT page, count(*) AS n_lines, list_sort(list(DISTINCT category_id)) AS categories, arg_max(category_id, line_no) AS winner
FROM map_lines GROUP BY page HAVING count(DISTINCT category_id) >= 2
