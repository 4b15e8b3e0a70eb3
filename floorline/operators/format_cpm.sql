-- uses: floor_chain
SELECT customer_id, app_id, platform, ad_type, country, CAST(slot AS INTEGER) AS rung, cpm, printf('%.2f', cpm) AS cpm_text
FROM rungs
