SELECT w.page, w.category_id AS embedded_category, m.category_id AS map_category, count(*) AS n_views, CAST(sum(w.freq) AS BIGINT) AS freq_sum
FROM views w JOIN category_map m USING (page) WHERE w.category_id <> m.category_id GROUP BY ALL
