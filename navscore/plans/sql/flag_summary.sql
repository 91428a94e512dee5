SELECT is_fictive, is_valid, count(*) AS n_clients, count(*) FILTER (WHERE len(vl) > 0) AS n_with_visits,
       CAST(sum(len(vl)) AS BIGINT) AS n_visits
FROM visit_lists GROUP BY is_fictive, is_valid
