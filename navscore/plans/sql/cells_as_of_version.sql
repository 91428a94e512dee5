-- standalone
SELECT row_key, family, qualifier, value, version FROM profile_cells
WHERE version <= 1377993600000000
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) = 1
