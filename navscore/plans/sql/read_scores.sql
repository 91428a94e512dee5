-- standalone
SELECT line_no, parts[1] AS client_id, CAST(len(parts) AS INT) AS n_fields,
       list_transform(parts[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS notes
FROM (SELECT line_no, string_split(rtrim(value, ';'), ';') AS parts FROM score_lines)
