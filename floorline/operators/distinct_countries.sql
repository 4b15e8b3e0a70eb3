-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, country, first_pos, country_pos, n_records FROM ladders
