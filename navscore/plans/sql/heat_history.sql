SELECT CAST(a.d AS DATE) AS as_of, v.client_id,
       CAST((count(*) FILTER (WHERE date_diff('day', v.visit_date, CAST(a.d AS DATE)) BETWEEN 1 AND 3) + 1)
          * (count(*) FILTER (WHERE date_diff('day', v.visit_date, CAST(a.d AS DATE)) BETWEEN 1 AND 13) + 1)
          * (count(*) FILTER (WHERE date_diff('day', v.visit_date, CAST(a.d AS DATE)) BETWEEN 1 AND 29) + 1) AS DOUBLE) AS heat
FROM visits_parsed v CROSS JOIN range(DATE '2013-09-01', DATE '2013-10-11', INTERVAL 1 DAY) a(d)
GROUP BY a.d, v.client_id
HAVING heat > 1.0
