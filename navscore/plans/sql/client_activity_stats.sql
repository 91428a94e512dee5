SELECT c.client_id,
       CAST(count(DISTINCT v.visit_pos) AS BIGINT) AS n_visits,
       CAST(coalesce((SELECT count(*) FROM views w WHERE w.client_id = c.client_id), 0) AS BIGINT) AS n_views,
       CAST(coalesce((SELECT sum(freq) FROM views w WHERE w.client_id = c.client_id), 0) AS BIGINT) AS freq_total,
       CAST(count(DISTINCT v.cookie) AS BIGINT) AS n_cookies,
       min(v.visit_date) AS first_date, max(v.visit_date) AS last_date
FROM visit_lists c LEFT JOIN visits_parsed v USING (client_id)
GROUP BY c.client_id
