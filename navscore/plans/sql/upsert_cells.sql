-- standalone
SELECT row_key, family, qualifier, value, version FROM (
  SELECT row_key, family, qualifier, value, version FROM profile_cells
  UNION ALL
  SELECT row_key, family, qualifier, value, version FROM cell_batches WHERE value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
