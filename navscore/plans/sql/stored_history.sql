-- Stored client histories decoded in plain SQL: newest cells, packed records,
-- visits, views, the category map.  Every reference query starts from here.
WITH newest AS (
  SELECT row_key, family, qualifier, value, version FROM profile_cells
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
), records AS (
  SELECT row_key,
         max(CASE WHEN family = 'navi' AND qualifier = 'isfictif' THEN value END) AS isfictif,
         max(CASE WHEN family = 'navi' AND qualifier = 'isvalid' THEN value END) AS isvalid,
         max(CASE WHEN family = 'navi' AND qualifier = 'visites' THEN value END) AS visites
  FROM newest GROUP BY row_key
), visit_lists AS (
  SELECT row_key AS client_id,
         lower(isfictif) = 'true' AS is_fictive,
         lower(isvalid) = 'true' AS is_valid,
         CASE WHEN rtrim(visites, chr(2)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(visites, chr(2)), chr(2)) END AS vl
  FROM records
), visits AS (
  SELECT client_id, pos - 1 AS visit_pos, string_split(vl[pos], chr(3)) AS p
  FROM (SELECT client_id, vl, unnest(generate_series(1, len(vl))) AS pos FROM visit_lists)
), visits_parsed AS (
  SELECT client_id, visit_pos, p[1] AS cookie, p[2] AS date,
         lower(p[3]) = 'true' AS is_verified,
         make_date(CAST(split_part(p[2], '/', 3) AS INT), CAST(split_part(p[2], '/', 2) AS INT),
                   CAST(split_part(p[2], '/', 1) AS INT)) AS visit_date,
         CASE WHEN rtrim(p[4], chr(4)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(p[4], chr(4)), chr(4)) END AS wl
  FROM visits
), views AS (
  SELECT client_id, visit_pos, pos - 1 AS view_pos, cookie, date, is_verified,
         string_split(wl[pos], chr(5))[1] AS page,
         CAST(string_split(wl[pos], chr(5))[2] AS INT) AS category_id,
         CAST(string_split(wl[pos], chr(5))[3] AS INT) AS freq
  FROM (SELECT *, unnest(generate_series(1, len(wl))) AS pos FROM visits_parsed)
), map_lines AS (
  SELECT line_no, string_split(rtrim(value, ';'), ';')[1] AS page,
         CAST(string_split(rtrim(value, ';'), ';')[2] AS INT) AS category_id
  FROM category_lines
), category_map AS (
  SELECT page, arg_max(category_id, line_no) AS category_id FROM map_lines GROUP BY page
), heat AS (
  SELECT c.client_id,
         CAST(count(*) FILTER (WHERE date_diff('day', v.visit_date, DATE '2013-09-20') BETWEEN 1 AND 3) AS BIGINT) AS n_days,
         CAST(count(*) FILTER (WHERE date_diff('day', v.visit_date, DATE '2013-09-20') BETWEEN 1 AND 13) AS BIGINT) AS n_weeks,
         CAST(count(*) FILTER (WHERE date_diff('day', v.visit_date, DATE '2013-09-20') BETWEEN 1 AND 29) AS BIGINT) AS n_months
  FROM visit_lists c LEFT JOIN visits_parsed v USING (client_id)
  GROUP BY c.client_id
), freqs AS (
  SELECT w.client_id, m.category_id, CAST(sum(w.freq) AS BIGINT) AS freq_sum
  FROM views w JOIN category_map m USING (page)
  GROUP BY w.client_id, m.category_id
), slots AS (
  SELECT h.client_id, s.i, CAST(coalesce(f.freq_sum, 0) AS DOUBLE) AS v
  FROM heat h CROSS JOIN range(1, 101) s(i)
  LEFT JOIN freqs f ON f.client_id = h.client_id AND f.category_id = s.i
), scores AS (
  SELECT h.client_id,
         list_prepend(CAST((h.n_days + 1) * (h.n_weeks + 1) * (h.n_months + 1) AS DOUBLE),
                      list(s.v ORDER BY s.i)) AS notes
  FROM heat h JOIN slots s USING (client_id)
  GROUP BY h.client_id, h.n_days, h.n_weeks, h.n_months
)
