SELECT client_id, CAST((n_days + 1) * (n_weeks + 1) * (n_months + 1) AS DOUBLE) AS heat FROM heat
