-- uses: floor_chain
, vals AS (
  SELECT customer_id, app_id, platform, ad_type, package_name, slot, entry_pos, unnest(entry_values) AS v FROM entries
)
SELECT customer_id, app_id, platform, ad_type, package_name, slot,
       lower(regexp_replace(v, '^[\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]+|[\pZ\x{09}-\x{0D}\x{85}\x{1C}-\x{1F}]+$', '', 'g')) AS country,
       CAST(count(*) AS BIGINT) AS n_occurrences,
       CAST(count(DISTINCT entry_pos) AS BIGINT) AS n_entries
FROM vals GROUP BY ALL HAVING count(*) > 1
