-- standalone
SELECT row_key, family, qualifier, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       count(DISTINCT value) AS n_values, min(version) AS first_version, max(version) AS last_version
FROM profile_cells GROUP BY row_key, family, qualifier
