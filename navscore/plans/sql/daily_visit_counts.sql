SELECT v.visit_date, count(*) AS n_visits, count(DISTINCT v.client_id) AS n_clients,
       CAST(sum(len(v.wl)) AS BIGINT) AS n_views,
       CAST(sum(coalesce((SELECT sum(w.freq) FROM views w WHERE w.client_id = v.client_id AND w.visit_pos = v.visit_pos), 0)) AS BIGINT) AS freq_total
FROM visits_parsed v GROUP BY v.visit_date
