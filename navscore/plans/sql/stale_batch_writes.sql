-- standalone
WITH b AS (SELECT DISTINCT batch_id, row_key, family, qualifier, version, value FROM cell_batches),
s AS (SELECT row_key, family, qualifier, max(version) AS stored_version FROM profile_cells GROUP BY ALL)
SELECT b.batch_id, b.row_key, b.family, b.qualifier, b.version AS batch_version, s.stored_version
FROM b JOIN s USING (row_key, family, qualifier) WHERE b.version < s.stored_version
