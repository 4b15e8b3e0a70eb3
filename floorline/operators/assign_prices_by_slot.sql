-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, slot, ad_unit_id, country, country_pos, cpm FROM assigned
