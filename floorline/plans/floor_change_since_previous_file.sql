-- uses: floor_chain chosen=top_two
, ranked AS (
  SELECT a.customer_id, a.app_id, a.platform, a.ad_type, a.package_name, a.slot, a.country, a.cpm_text, t.rn
  FROM assigned a JOIN top_two t USING (customer_id, app_id, platform, ad_type, object_key)
),
latest_prices AS (SELECT * FROM ranked WHERE rn = 1),
previous_prices AS (SELECT * FROM ranked WHERE rn = 2)
SELECT coalesce(l.customer_id, p.customer_id) AS customer_id, coalesce(l.app_id, p.app_id) AS app_id,
       coalesce(l.platform, p.platform) AS platform, coalesce(l.ad_type, p.ad_type) AS ad_type,
       coalesce(l.package_name, p.package_name) AS package_name, coalesce(l.slot, p.slot) AS slot,
       coalesce(l.country, p.country) AS country,
       l.cpm_text AS latest_cpm, p.cpm_text AS previous_cpm,
       CASE WHEN p.cpm_text IS NULL THEN 'added' WHEN l.cpm_text IS NULL THEN 'removed'
            WHEN p.cpm_text <> l.cpm_text THEN 'changed' ELSE 'same' END AS change
FROM latest_prices l
FULL OUTER JOIN previous_prices p
  ON l.customer_id = p.customer_id AND l.app_id = p.app_id AND l.platform = p.platform AND l.ad_type = p.ad_type
 AND l.package_name = p.package_name AND l.slot = p.slot AND l.country = p.country
