SELECT CAST((n_days + 1) * (n_weeks + 1) * (n_months + 1) AS DOUBLE) AS heat, count(*) AS n_clients FROM heat GROUP BY 1
