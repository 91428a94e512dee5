SELECT CAST(i AS INT) AS category_id, CAST(rank AS INT) AS rank, client_id, v AS slot FROM (
  SELECT i, client_id, v, row_number() OVER (PARTITION BY i ORDER BY v DESC, client_id) AS rank FROM slots WHERE v > 0)
WHERE rank <= 10
