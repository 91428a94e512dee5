, old_lines AS (
  SELECT line_no, parts[1] AS client_id, list_transform(parts[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS notes
  FROM (SELECT line_no, string_split(rtrim(value, ';'), ';') AS parts FROM score_lines)
  WHERE len(parts) = 102
), old AS (
  SELECT client_id, arg_max(notes, line_no) AS notes FROM old_lines
  WHERE NOT list_bool_or(list_transform(notes, lambda x: x IS NULL)) GROUP BY client_id
)
SELECT client_id, o.notes IS NOT NULL AS in_old, n.notes IS NOT NULL AS in_new, o.notes[1] AS heat_old, n.notes[1] AS heat_new,
       CASE WHEN o.notes IS NOT NULL AND n.notes IS NOT NULL THEN
         list_sum(list_transform(generate_series(2, 101), lambda i: abs(o.notes[i] - n.notes[i]))) END AS l1
FROM old o FULL OUTER JOIN scores n USING (client_id)
