-- uses: floor_chain
, configured AS (SELECT DISTINCT customer_id, app_id, platform, ad_type, package_name, slot FROM entries)
SELECT s.customer_id, s.app_id, s.platform, s.ad_type, s.package_name, s.slot, s.ad_unit_id, s.ad_unit_name,
       coalesce(json_array_length(json_extract(u.raw, '$.bid_floors')) > 0, false) AS had_floors
FROM slots s
JOIN ad_units u ON u.customer_id = s.customer_id AND u.source_pos = s.source_pos
WHERE NOT EXISTS (
  SELECT 1 FROM configured c
  WHERE c.customer_id = s.customer_id AND c.app_id = s.app_id AND c.platform = s.platform
    AND c.ad_type = s.ad_type AND c.package_name = s.package_name AND c.slot = s.slot)
