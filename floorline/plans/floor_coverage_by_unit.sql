-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, slot, ad_unit_id,
       CAST(count(*) AS BIGINT) AS n_entries,
       CAST(sum(len(entry_values)) AS BIGINT) AS n_countries,
       min(CAST(cpm_text AS DOUBLE)) AS min_cpm,
       max(CAST(cpm_text AS DOUBLE)) AS max_cpm
FROM entries GROUP BY customer_id, app_id, platform, ad_type, package_name, slot, ad_unit_id
