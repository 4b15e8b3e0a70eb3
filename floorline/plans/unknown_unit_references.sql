SELECT source, customer_id, ad_unit_id, CAST(count(*) AS BIGINT) AS n_rows
FROM (
  SELECT 'patch' AS source, customer_id, ad_unit_id FROM (SELECT DISTINCT ON (patch_id) * FROM unit_patches)
  UNION ALL
  SELECT 'experiment' AS source, customer_id, ad_unit_id FROM unit_experiments
) r
WHERE NOT EXISTS (SELECT 1 FROM ad_units u WHERE u.customer_id = r.customer_id AND u.id = r.ad_unit_id)
GROUP BY source, customer_id, ad_unit_id
