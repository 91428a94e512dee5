SELECT CAST(i AS INT) AS category_id, count(*) FILTER (WHERE v > 0) AS n_clients, CAST(sum(v) AS BIGINT) AS freq_total
FROM slots GROUP BY i
