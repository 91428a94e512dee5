SELECT row_key, 'navi' AS family, q AS qualifier, v AS value FROM (
  SELECT row_key, 'isfictif' AS q, isfictif AS v FROM records
  UNION ALL SELECT row_key, 'isvalid', isvalid FROM records
  UNION ALL SELECT row_key, 'visites', visites FROM records)
