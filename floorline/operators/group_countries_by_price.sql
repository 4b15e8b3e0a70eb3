-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, slot, cpm_text, entry_pos, countries FROM entries
