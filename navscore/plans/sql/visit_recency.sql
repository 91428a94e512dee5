SELECT client_id, visit_pos, visit_date, CAST(date_diff('day', visit_date, DATE '2013-09-20') AS INT) AS age FROM visits_parsed
