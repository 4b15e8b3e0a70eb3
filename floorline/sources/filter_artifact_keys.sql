-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, object_key, last_modified FROM candidates
