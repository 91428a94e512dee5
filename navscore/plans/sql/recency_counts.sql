SELECT client_id, n_days, n_weeks, n_months FROM heat
