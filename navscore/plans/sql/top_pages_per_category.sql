SELECT category_id, CAST(rank AS INT) AS rank, page, freq_sum FROM (
  SELECT category_id, page, freq_sum, row_number() OVER (PARTITION BY category_id ORDER BY freq_sum DESC, page) AS rank
  FROM (SELECT m.category_id, w.page, CAST(sum(w.freq) AS BIGINT) AS freq_sum FROM views w JOIN category_map m USING (page) GROUP BY ALL))
WHERE rank <= 5
