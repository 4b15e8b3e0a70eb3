-- uses: floor_chain
, listed AS (
  SELECT DISTINCT l.object_key FROM artifact_listing l JOIN key_class k USING (object_key) WHERE k.kind = 'percentile'
)
SELECT coalesce(f.object_key, l.object_key) AS object_key,
       coalesce(f.status, 'missing_body') AS status,
       f.n_records, f.missing,
       l.object_key IS NOT NULL AS listed
FROM file_ok f FULL OUTER JOIN listed l ON f.object_key = l.object_key
