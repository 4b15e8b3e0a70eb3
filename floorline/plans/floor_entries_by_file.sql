-- uses: floor_chain chosen=usable_candidates
SELECT customer_id, app_id, platform, ad_type, package_name, object_key, slot, ad_unit_id, ad_unit_name, entry_pos,
       cpm_text AS cpm, country_group_name, array_to_string(entry_values, ',') AS countries
FROM entries
