-- uses: floor_chain
SELECT min(f.object_key) AS first_key, k.customer_id, k.app_id, k.file_name,
       list(f.object_key ORDER BY f.object_key) AS keys,
       CAST(count(*) AS BIGINT) AS n_objects,
       CAST(octet_length(encode(f.body)) AS BIGINT) AS n_bytes
FROM percentile_files f JOIN key_class k USING (object_key)
WHERE k.kind = 'percentile'
GROUP BY k.customer_id, k.app_id, k.file_name, f.body
HAVING count(*) > 1
