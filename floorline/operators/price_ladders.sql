-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, country, country_pos, prices FROM ladders
