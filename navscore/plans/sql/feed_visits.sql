-- standalone
WITH f AS (SELECT DISTINCT * FROM view_feed),
checked AS (
  SELECT *,
    CASE WHEN regexp_matches(visit_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(visit_date, '%d/%m/%Y') AS DATE) END AS visit_day
  FROM f),
reasons AS (
  SELECT *, CASE WHEN client_id IS NULL THEN 'null_client'
                 WHEN cookie IS NULL THEN 'null_cookie'
                 WHEN visit_day IS NULL THEN 'bad_date'
                 WHEN is_verified IS NULL THEN 'null_verified'
                 WHEN category_id IS NULL THEN 'null_category'
                 WHEN freq IS NULL OR freq < 1 THEN 'bad_freq' END AS reason
  FROM checked)
SELECT client_id, cookie, visit_day AS visit_date, bool_or(is_verified) AS is_verified,
       count(*) AS n_views, CAST(sum(freq) AS BIGINT) AS freq_sum,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reasons WHERE reason IS NULL GROUP BY client_id, cookie, visit_day
