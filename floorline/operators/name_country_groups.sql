-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, slot, cpm_text, country_group_name FROM entries
