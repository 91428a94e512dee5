SELECT CAST(a.i AS INT) AS cat_a, CAST(b.i AS INT) AS cat_b, count(*) AS n_both
FROM slots a JOIN slots b ON a.client_id = b.client_id AND a.i < b.i
WHERE a.v > 0 AND b.v > 0 GROUP BY a.i, b.i
