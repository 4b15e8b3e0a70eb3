-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, package_name, source_pos, ad_unit_id, ad_unit_name FROM selected
