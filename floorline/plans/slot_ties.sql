-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, suffix,
       CAST(count(*) AS BIGINT) AS n_units,
       list(ad_unit_id ORDER BY source_pos) AS ad_unit_ids,
       min(slot) AS first_slot
FROM slots GROUP BY customer_id, app_id, platform, ad_type, package_name, suffix
HAVING count(*) > 1
