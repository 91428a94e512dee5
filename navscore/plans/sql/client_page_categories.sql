SELECT client_id, page, category_id,
       CAST(row_number() OVER (PARTITION BY client_id ORDER BY first_pos) - 1 AS INT) AS first_seen
FROM (SELECT client_id, page, category_id, min(visit_pos * 1000000 + view_pos) AS first_pos
      FROM views GROUP BY client_id, page, category_id)
